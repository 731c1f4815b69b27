"""Jobs: each reads its tables from a data folder, runs the operators and returns a DataFrame.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds ``<table>.parquet`` folders.
Jobs that keep results write them under the session's shared checkpoint folder.
"""

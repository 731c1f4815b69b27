"""Structured Streaming jobs: running summaries of arriving games and ingestion of arriving files.

Every job keeps its progress in a checkpoint folder, so that after a stop it resumes where it
left off: each arriving file is processed once and no row is counted twice.
"""

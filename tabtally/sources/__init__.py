"""Reading inputs (tables, CSV files, upload lines, JDBC) and keeping results (result store, JDBC)."""

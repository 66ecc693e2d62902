"""Reading and writing tables: staged Parquet, job output, JSON lines, JDBC and the raw dump."""

"""Readers and writers for CSV files, the paginated user API, Parquet tables and JDBC."""

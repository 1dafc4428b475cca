"""Data I/O: declared schemas, Parquet tables and fetched web pages."""

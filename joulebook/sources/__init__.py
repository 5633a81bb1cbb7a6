"""I/O for Parquet tables, CSV files, multi-table transactions and scratch storage."""

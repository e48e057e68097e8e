"""Data I/O: explicit schemas, Parquet, CSV, raw text, JDBC and versioned tables."""

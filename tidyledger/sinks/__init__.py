"""Zone writers for CSV, catalog-registered Parquet, raw bytes and incremental batch tables."""

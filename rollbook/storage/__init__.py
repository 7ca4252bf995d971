"""Table storage: Parquet directories that are fully written before they are published."""

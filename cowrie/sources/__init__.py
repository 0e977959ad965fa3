"""Raw landing tables, model scans and the versioned Parquet table store."""

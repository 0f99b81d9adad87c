"""Invoice jobs: ingest shops' CSV files from a landing directory into a Parquet archive."""

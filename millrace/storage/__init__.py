"""Storage for job output: Parquet folders, keyed tables and catalog tables."""

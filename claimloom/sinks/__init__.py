"""Data sinks: CSV snapshots, Parquet datasets and catalog tables."""

"""Data sources: Parquet tables, saved API responses and the paginated API."""

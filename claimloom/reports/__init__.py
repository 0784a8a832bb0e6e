"""Reports on cleaned records. Each takes a DataFrame and returns a DataFrame."""

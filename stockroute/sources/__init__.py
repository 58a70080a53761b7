"""Data sources: Parquet extracts, relational databases and raw device files."""

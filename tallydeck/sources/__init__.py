"""Data sources: Parquet tables, relational databases and the geocoder."""

"""Readers for export directories, the station feed, Parquet datasets and SQL databases."""

"""Data quality checks for stored trips and station names."""

"""Writers for staging directories, catalog tables and SQL databases."""

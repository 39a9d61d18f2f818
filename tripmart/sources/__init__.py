"""Reading and writing layer tables: raw CSV exports, Parquet folders and catalog tables."""

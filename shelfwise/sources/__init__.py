"""Reading and writing: source tables, CSV and Parquet files, the landing area, the catalog."""

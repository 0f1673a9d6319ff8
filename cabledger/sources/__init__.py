"""Trip and zone data sources: landed CSV files, the raw archive and Parquet tables."""

"""Output sinks: Parquet folders, versioned tables, the warehouse and databases."""

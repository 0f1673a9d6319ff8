"""Data quality checks for deliveries and trips, and trip cleaning."""

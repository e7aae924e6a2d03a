"""Data quality checks and repairs for the source data and the stored star schema."""

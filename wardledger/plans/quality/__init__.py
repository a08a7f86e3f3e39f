"""Data quality jobs that report defects without modifying the source data."""

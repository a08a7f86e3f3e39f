"""Data sources and sinks: Parquet, catalogs, databases and CSV files."""

"""Batch jobs: extracts, reports, data quality checks and routine lookups."""

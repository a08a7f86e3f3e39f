"""Reports for finance and clinic operations."""

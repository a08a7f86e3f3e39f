"""Simple, commonly used queries for the billing office."""

"""Reproducible test data: generate tables with controlled defects, or inject them into real ones."""

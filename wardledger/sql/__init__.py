"""Run analysts' SQL against the source tables and record an audit trail."""

"""Tests for the corpus operators. All texts, addresses, numbers and credentials are synthetic."""

"""Models for scoring bills, appointments and patients, and for forecasting billing volume."""

"""Forecasting and estimation models trained on historical warehouse data."""

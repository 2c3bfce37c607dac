"""Forecasting, prediction and recommendation models trained on trip data."""

"""Forecasting, prediction and imputation models, evaluated on the most recent trips."""

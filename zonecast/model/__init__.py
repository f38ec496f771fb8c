"""Fitting, validating and explaining the forecast models."""

"""Measure and forecast the balance of ride demand and driver supply by zone, on Spark."""

__version__ = "0.1.0"

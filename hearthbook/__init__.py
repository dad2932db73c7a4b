"""Reliable monthly household metrics from repeatedly loaded bank and card records, on Spark."""

__version__ = "0.1.0"

"""Estimates, suggestions and forecasts. These jobs do not modify the ledger."""

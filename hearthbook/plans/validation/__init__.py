"""Validation jobs for Silver, the ledger and Gold."""

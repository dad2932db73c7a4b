"""Queries that build the monthly Gold tables individually."""

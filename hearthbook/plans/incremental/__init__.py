"""Batch jobs that merge new loads into stored tables."""

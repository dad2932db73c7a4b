"""Canonical layer stages and reports on their transformations."""

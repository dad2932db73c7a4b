"""Readers for input tables and uploaded statements, and storage for job outputs."""

"""Audits of deduplication and ingestion runs."""

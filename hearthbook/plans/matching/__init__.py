"""Matching and reconciliation of card settlements, transfers and refunds."""

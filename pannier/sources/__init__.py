"""Readers for the Parquet input tables, raw CSV exports and JSON responses in the legacy prediction log."""

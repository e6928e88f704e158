"""Readers for stored tables, fetched record pages and settings."""

"""Cleaned tables: latest state, histories and enriched rows."""

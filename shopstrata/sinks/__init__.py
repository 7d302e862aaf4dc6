"""Parquet storage with atomic multi-table updates through a commit record."""

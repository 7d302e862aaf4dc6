"""Append-only copies of the source tables, loaded incrementally by a cursor column."""

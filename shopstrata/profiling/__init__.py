"""Exact and approximate data profiling."""

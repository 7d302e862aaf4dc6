"""Incremental ELT for an online shop on PySpark: seed, bronze, silver, quality checks and gold."""

__version__ = "0.1.0"

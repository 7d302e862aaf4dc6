"""Connectors: version archives, snapshot folders, databases and CSV exports."""

"""Data quality checks for rows that match the declared schema but violate business rules."""

"""Apply batches of new orders and status updates to the stored tables."""

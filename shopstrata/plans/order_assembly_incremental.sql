WITH $assembled_orders
SELECT * FROM assembled_orders

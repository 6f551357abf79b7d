-- The order extract read back from JSON lines: every row unchanged.
SELECT * FROM raw_orders

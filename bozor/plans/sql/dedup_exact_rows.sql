-- Distinct rows of the order extract over all nine columns, nulls equal.
SELECT DISTINCT * FROM raw_orders

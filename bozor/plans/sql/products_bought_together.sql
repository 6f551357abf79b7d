-- Product pairs that five or more orders hold together, with lift.
WITH held AS (SELECT DISTINCT order_id, product_id FROM raw_order_items),
sizes AS (SELECT product_id, count(*) AS orders FROM held GROUP BY 1),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
  FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id
  GROUP BY 1, 2 HAVING count(*) >= 5
)
SELECT product_a, product_b, orders_together, a.orders AS orders_a, b.orders AS orders_b,
  CAST(orders_together AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM held) / (a.orders * b.orders) AS lift
FROM pairs JOIN sizes a ON product_a = a.product_id JOIN sizes b ON product_b = b.product_id

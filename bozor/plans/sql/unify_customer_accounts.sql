-- Accounts that reach each other through shared email addresses, with the smallest one of each buyer.
WITH RECURSIVE held AS (
  SELECT DISTINCT customer_id, lower(regexp_replace(email, '^[\s\x0b\x{85}\p{Z}]+|[\s\x0b\x{85}\p{Z}]+$', '', 'g')) AS address
  FROM raw_customers
),
links AS (
  SELECT DISTINCT a.customer_id AS a, b.customer_id AS b FROM held a JOIN held b ON a.address = b.address
  WHERE a.address <> ''
),
reach AS (
  SELECT DISTINCT customer_id, customer_id AS other FROM raw_customers
  UNION
  SELECT r.customer_id, l.b FROM reach r JOIN links l ON r.other = l.a
)
SELECT customer_id, min(other) AS buyer_id, count(*) AS accounts FROM reach GROUP BY 1

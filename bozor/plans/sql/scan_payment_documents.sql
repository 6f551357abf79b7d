-- payme documents (latest landing of each name): one row per array element, one row for a lone object,
-- one row of nulls marked corrupt for a body that does not parse.
WITH latest AS (
  SELECT * FROM payment_files
  WHERE file_name LIKE 'payme\_%.json' ESCAPE '\'
  QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY landed_at DESC, file_id DESC) = 1
),
docs AS (SELECT file_name, TRY_CAST(body AS JSON) AS j FROM latest),
arr AS (
  SELECT file_name, unnest(from_json(j, '[{"payment_id":"VARCHAR","order_id":"BIGINT","amount":"DECIMAL(18,2)","currency":"VARCHAR","status":"VARCHAR","source":"VARCHAR","paid_at":"VARCHAR"}]')) AS o
  FROM docs WHERE json_type(j) = 'ARRAY'
),
obj AS (
  SELECT file_name, from_json(j, '{"payment_id":"VARCHAR","order_id":"BIGINT","amount":"DECIMAL(18,2)","currency":"VARCHAR","status":"VARCHAR","source":"VARCHAR","paid_at":"VARCHAR"}') AS o
  FROM docs WHERE json_type(j) = 'OBJECT'
)
SELECT file_name, o.payment_id, o.order_id, o.amount, o.currency, o.status, o.source, o.paid_at, false AS corrupt FROM arr
UNION ALL
SELECT file_name, o.payment_id, o.order_id, o.amount, o.currency, o.status, o.source, o.paid_at, false FROM obj
UNION ALL
SELECT file_name, NULL::VARCHAR, NULL::BIGINT, NULL::DECIMAL(18,2), NULL::VARCHAR, NULL::VARCHAR, NULL::VARCHAR, NULL::VARCHAR, true
FROM docs WHERE j IS NULL OR json_type(j) NOT IN ('ARRAY', 'OBJECT')

-- Files stored per route by case-sensitive name prefix, latest landing of each name, with its UTF-8 size.
SELECT CASE WHEN starts_with(file_name, 'payme_') THEN 'payments/payme' ELSE 'payments/click' END AS route,
  file_name, landed_at, CAST(octet_length(body::BLOB) AS BIGINT) AS bytes
FROM payment_files
WHERE starts_with(file_name, 'payme_') OR starts_with(file_name, 'click_')
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY landed_at DESC, file_id DESC) = 1

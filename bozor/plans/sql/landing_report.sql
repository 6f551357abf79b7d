-- Per drop route: distinct file names, their bytes (latest landing) and the largest file.
WITH latest AS (
  SELECT * FROM payment_files
  QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY landed_at DESC, file_id DESC) = 1
)
SELECT CASE WHEN starts_with(file_name, 'payme_') THEN 'payme' WHEN starts_with(file_name, 'click_') THEN 'click'
            ELSE 'unrouted' END AS route,
  CAST(count(*) AS BIGINT) AS files, CAST(sum(octet_length(body::BLOB)) AS BIGINT) AS bytes,
  CAST(max(octet_length(body::BLOB)) AS BIGINT) AS largest_bytes
FROM latest GROUP BY 1

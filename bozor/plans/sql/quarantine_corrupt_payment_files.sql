-- Landings of provider files whose body is not a JSON array of objects.
SELECT file_id, file_name, landed_at FROM payment_files
WHERE (file_name LIKE 'payme\_%.json' ESCAPE '\' OR file_name LIKE 'click\_%.json' ESCAPE '\')
  AND NOT coalesce(json_type(TRY_CAST(body AS JSON)) = 'ARRAY', false)

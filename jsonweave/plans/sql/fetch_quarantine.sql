-- Distinct fetch rows that are not usable, with their reason; bodies left out.
WITH logs AS (
  SELECT DISTINCT * FROM (
    SELECT 'entity' AS kind, * FROM entity_fetches
    UNION ALL SELECT 'chain', * FROM chain_fetches
    UNION ALL SELECT 'type', * FROM type_fetches)
)
SELECT kind, url, fetched_at, status, error,
  CASE WHEN status IS NULL OR status <> 200 THEN 'http_error' ELSE 'bad_body' END AS reason
FROM logs
WHERE NOT COALESCE(status = 200 AND (CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END), false)

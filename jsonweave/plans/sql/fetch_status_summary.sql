-- Fetch attempts per kind, UTC day and status, with status-200 bodies that are not objects.
WITH logs AS (
  SELECT 'entity' AS kind, * FROM entity_fetches
  UNION ALL SELECT 'chain', * FROM chain_fetches
  UNION ALL SELECT 'type', * FROM type_fetches
)
SELECT kind, CAST(timezone('UTC', fetched_at) AS DATE) AS day, status, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE status = 200 AND NOT COALESCE((CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END), false)) AS BIGINT) AS bad_body
FROM logs GROUP BY ALL

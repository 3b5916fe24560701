-- Requests and failures per kind, UTC hour and status.
WITH logs AS (
  SELECT 'entity' AS kind, * FROM entity_fetches
  UNION ALL SELECT 'chain', * FROM chain_fetches
  UNION ALL SELECT 'type', * FROM type_fetches
)
SELECT kind, date_trunc('hour', timezone('UTC', fetched_at)) AS hour, status,
  CAST(count(*) AS BIGINT) AS requests,
  CAST(count(*) FILTER (WHERE NOT COALESCE((status = 200 AND (CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END)), false)) AS BIGINT) AS failures
FROM logs GROUP BY ALL

-- One row per (kind, url) over the three fetch logs: the usable row with the latest
-- fetched_at, else the latest row; ties to the greatest body (null lowest), then the
-- smallest status (null lowest).
WITH logs AS (
  SELECT 'entity' AS kind, * FROM entity_fetches
  UNION ALL SELECT 'chain', * FROM chain_fetches
  UNION ALL SELECT 'type', * FROM type_fetches
), marked AS (
  SELECT *, COALESCE(status = 200 AND (CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END), false) AS usable FROM logs
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY kind, url ORDER BY usable DESC, fetched_at DESC,
      body DESC NULLS LAST, status ASC NULLS FIRST) AS rn,
    count(*) OVER (PARTITION BY kind, url) AS attempts
  FROM marked
)
SELECT kind, url, fetched_at, status, body, error, usable, CAST(attempts AS BIGINT) AS attempts
FROM ranked WHERE rn = 1

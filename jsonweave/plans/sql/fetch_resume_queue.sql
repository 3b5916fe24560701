-- Listed entity and chain urls that still lack a usable fetch.
WITH pages AS (
  SELECT page_url, kind, body FROM (
    SELECT *, row_number() OVER (PARTITION BY page_url ORDER BY fetched_at DESC, body DESC) AS rn
    FROM index_pages WHERE (status = 200 AND (CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END))) WHERE rn = 1
), entries AS (
  SELECT kind, url, min(name) AS name FROM (
    SELECT kind, json_extract_string(e.value, '$.url') AS url, json_extract_string(e.value, '$.name') AS name
    FROM pages, json_each(CASE WHEN json_type(pages.body, '$.results') = 'ARRAY' THEN json_extract(pages.body, '$.results') ELSE '[]' END) AS e)
  WHERE url IS NOT NULL GROUP BY kind, url
),
logs AS (
  SELECT 'creature' AS kind, * FROM entity_fetches UNION ALL SELECT 'evolution-chain', * FROM chain_fetches
), state AS (
  SELECT kind, url, count(*) AS attempts, bool_or(COALESCE((status = 200 AND (CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END)), false)) AS any_usable,
    arg_max(status, (fetched_at, CASE WHEN status IS NULL THEN 1 ELSE 0 END, -coalesce(status, 0))) AS last_status
  FROM logs GROUP BY kind, url
)
SELECT e.kind, e.url, e.name, CAST(coalesce(s.attempts, 0) AS BIGINT) AS attempts, s.last_status
FROM entries e LEFT JOIN state s ON e.kind = s.kind AND e.url = s.url
WHERE e.kind IN ('creature', 'evolution-chain') AND NOT coalesce(s.any_usable, false)

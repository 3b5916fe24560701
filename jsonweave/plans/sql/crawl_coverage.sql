-- Per listed kind: listed urls with a usable fetch, with only failed fetches, never fetched.
WITH pages AS (
  SELECT page_url, kind, body FROM (
    SELECT *, row_number() OVER (PARTITION BY page_url ORDER BY fetched_at DESC, body DESC) AS rn
    FROM index_pages WHERE status = 200 AND (CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END))
  WHERE rn = 1
), entries AS (
  SELECT DISTINCT kind, json_extract_string(e.value, '$.url') AS url
  FROM pages, json_each(CASE WHEN json_type(pages.body, '$.results') = 'ARRAY' THEN json_extract(pages.body, '$.results') ELSE '[]' END) AS e
), logs AS (
  SELECT 'creature' AS kind, * FROM entity_fetches
  UNION ALL SELECT 'evolution-chain', * FROM chain_fetches
  UNION ALL SELECT 'type', * REPLACE (split_part(url, '?', 1) AS url) FROM type_fetches
), state AS (
  SELECT kind, url, bool_or(COALESCE(status = 200 AND (CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END), false)) AS any_usable
  FROM logs GROUP BY kind, url
)
SELECT e.kind, CAST(count(*) AS BIGINT) AS listed,
  CAST(count(*) FILTER (WHERE s.any_usable) AS BIGINT) AS usable,
  CAST(count(*) FILTER (WHERE NOT s.any_usable) AS BIGINT) AS failed_only,
  CAST(count(*) FILTER (WHERE s.url IS NULL) AS BIGINT) AS never_fetched,
  count(*) FILTER (WHERE s.any_usable) / count(*) AS usable_share
FROM entries e LEFT JOIN state s ON e.kind = s.kind AND e.url = s.url
WHERE e.url IS NOT NULL GROUP BY e.kind

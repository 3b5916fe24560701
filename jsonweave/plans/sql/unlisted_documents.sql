-- Current entity and chain documents whose url no current index page lists.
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
docs AS (
  SELECT DISTINCT kind, url FROM (SELECT 'creature' AS kind, * FROM entity_fetches UNION ALL SELECT 'evolution-chain', * FROM chain_fetches)
  WHERE status = 200 AND (CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END)
)
SELECT kind, url FROM docs d WHERE NOT EXISTS (SELECT 1 FROM entries e WHERE e.url = d.url AND e.kind = d.kind)

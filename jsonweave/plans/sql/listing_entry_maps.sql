-- Every element of every current listing page as a string map, with its position.
WITH pages AS (
  SELECT page_url, kind, body FROM (
    SELECT *, row_number() OVER (PARTITION BY page_url ORDER BY fetched_at DESC, body DESC) AS rn
    FROM index_pages WHERE status = 200 AND (CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END))
  WHERE rn = 1
), el AS (
  SELECT page_url, kind, CAST(e.key AS INTEGER) AS position, e.value AS v
  FROM pages, json_each(CASE WHEN json_type(pages.body, '$.results') = 'ARRAY' THEN json_extract(pages.body, '$.results') ELSE '[]' END) AS e
)
SELECT page_url, kind, position,
  CASE WHEN json_type(v) = 'OBJECT' THEN
    map_from_entries(coalesce((SELECT list({'k': f.key, 'v': CASE WHEN f.type = 'NULL' THEN NULL ELSE json_extract_string(f.value, '$') END})
                               FROM json_each(v) AS f), [])) END AS entry
FROM el

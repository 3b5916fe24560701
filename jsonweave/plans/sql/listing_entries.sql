-- Every distinct (kind, url) listed by the current index pages, smallest non-null name.
WITH usable AS (
  SELECT * FROM index_pages WHERE status = 200 AND (CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END)
), cur AS (
  SELECT page_url, kind, body FROM (
    SELECT *, row_number() OVER (PARTITION BY page_url ORDER BY fetched_at DESC, body DESC) AS rn FROM usable)
  WHERE rn = 1
), el AS (
  SELECT kind, json_extract_string(e.value, '$.url') AS url, json_extract_string(e.value, '$.name') AS name
  FROM cur, json_each(cur.body, '$.results') AS e
)
SELECT kind, url, min(name) AS name FROM el WHERE url IS NOT NULL GROUP BY kind, url

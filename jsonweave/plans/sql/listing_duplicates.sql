-- Listed (kind, url) pairs occurring at least twice over the current index pages.
WITH usable AS (
  SELECT * FROM index_pages WHERE status = 200 AND (CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END)
), cur AS (
  SELECT page_url, kind, body FROM (
    SELECT *, row_number() OVER (PARTITION BY page_url ORDER BY fetched_at DESC, body DESC) AS rn FROM usable)
  WHERE rn = 1
), el AS (
  SELECT kind, page_url, json_extract_string(e.value, '$.url') AS url
  FROM cur, json_each(cur.body, '$.results') AS e
)
SELECT kind, url, CAST(count(*) AS BIGINT) AS times, CAST(count(DISTINCT page_url) AS BIGINT) AS pages
FROM el WHERE url IS NOT NULL GROUP BY kind, url HAVING count(*) >= 2

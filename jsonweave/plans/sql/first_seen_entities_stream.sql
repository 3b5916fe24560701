-- Per url, its earliest usable fetch, the name in it and its usable fetches.
WITH good AS (SELECT * FROM entity_fetches WHERE (status = 200 AND (CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END))),
first AS (
  SELECT url, fetched_at, body, row_number() OVER (PARTITION BY url ORDER BY fetched_at, body) AS rn,
    count(*) OVER (PARTITION BY url) AS n FROM good
)
SELECT url, fetched_at AS first_fetched_at,
  CASE WHEN json_type(body, '$.name') = 'VARCHAR' THEN json_extract_string(body, '$.name') END AS name,
  CAST(n AS BIGINT) AS usable_fetches
FROM first WHERE rn = 1

-- Entity urls whose usable body changed between 2026-03-10 and 2026-03-20 UTC.
WITH before AS (
  SELECT url, body FROM (
    SELECT url, body, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, body DESC) AS rn
    FROM entity_fetches WHERE (status = 200 AND (CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END)) AND fetched_at <= TIMESTAMPTZ '2026-03-10 00:00:00+00')
  WHERE rn = 1
),
after AS (
  SELECT url, body FROM (
    SELECT url, body, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, body DESC) AS rn
    FROM entity_fetches WHERE (status = 200 AND (CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END)) AND fetched_at <= TIMESTAMPTZ '2026-03-20 00:00:00+00')
  WHERE rn = 1
)
SELECT a.url, CASE WHEN b.body IS NULL THEN 'new' ELSE 'changed' END AS change,
  CASE WHEN json_type(b.body, '$.base_experience') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(b.body, '$.base_experience') AS INTEGER) END AS old_base_experience,
  CASE WHEN json_type(a.body, '$.base_experience') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(a.body, '$.base_experience') AS INTEGER) END AS new_base_experience
FROM after a LEFT JOIN before b ON a.url = b.url
WHERE b.body IS NULL OR b.body <> a.body

-- Versions of each entity document as runs of identical usable bodies.
WITH rows AS (
  SELECT DISTINCT url, fetched_at, status, body, error FROM entity_fetches
  WHERE status = 200 AND (CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END)
), marked AS (
  SELECT *, CASE WHEN lag(body) OVER w IS NULL OR lag(body) OVER w <> body THEN 1 ELSE 0 END AS starts
  FROM rows WINDOW w AS (PARTITION BY url ORDER BY fetched_at, body)
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY url ORDER BY fetched_at, body ROWS UNBOUNDED PRECEDING) AS version FROM marked
), versions AS (
  SELECT url, version, min(fetched_at) AS valid_from, arg_min(body, fetched_at) AS body, count(*) AS fetches
  FROM numbered GROUP BY url, version
)
SELECT url, CAST(version AS INTEGER) AS version, valid_from,
  lead(valid_from) OVER (PARTITION BY url ORDER BY version) AS valid_to, CAST(fetches AS BIGINT) AS fetches,
  CASE WHEN json_type(body, '$.base_experience') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(body, '$.base_experience') AS INTEGER) END AS base_experience
FROM versions

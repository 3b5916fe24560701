-- All current entity documents at the maximum height, ties kept.
WITH usable AS (
  SELECT url, fetched_at, body FROM entity_fetches
  WHERE status = 200 AND (CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END)
), cur AS (
  SELECT url, body FROM (
    SELECT url, body, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, body DESC) AS rn
    FROM usable) WHERE rn = 1
), ent AS (
  SELECT CASE WHEN json_type(body, '$.name') = 'VARCHAR' THEN json_extract_string(body, '$.name') END AS name,
    CASE WHEN json_type(body, '$.height') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$.height') AS INTEGER) END AS height
  FROM cur
)
SELECT name, height AS creature_height FROM ent WHERE height = (SELECT max(height) FROM ent)

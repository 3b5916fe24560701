-- The entity rows of the snapshot, which the stream must end with.
WITH marked AS (
  SELECT *, COALESCE((status = 200 AND (CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END)), false) AS usable FROM entity_fetches 
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY usable DESC, fetched_at DESC,
      body DESC NULLS LAST, status ASC NULLS FIRST) AS rn,
    count(*) OVER (PARTITION BY url) AS attempts
  FROM marked
)
SELECT url, fetched_at, status, body, error, usable, CAST(attempts AS BIGINT) AS attempts FROM ranked WHERE rn = 1

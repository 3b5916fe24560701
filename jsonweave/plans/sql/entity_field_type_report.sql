-- JSON kinds of each top-level field of the current entity documents.
WITH cur AS (
  SELECT url, fetched_at, body FROM (
    SELECT url, fetched_at, body,
      row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, body DESC) AS rn
    FROM entity_fetches
    WHERE status = 200 AND (CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END))
  WHERE rn = 1
),
fields AS (
  SELECT c.url, k.key AS field, CASE json_type(c.body, '$."' || k.key || '"')
      WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VARCHAR' THEN 'string'
      WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS json_type
  FROM cur c, json_each(c.body) AS k
), counts AS (SELECT field, json_type, count(*) AS documents FROM fields GROUP BY field, json_type)
SELECT field, json_type, CAST(documents AS BIGINT) AS documents,
  documents / sum(documents) OVER (PARTITION BY field) AS share FROM counts

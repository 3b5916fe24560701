-- Current chain bodies whose root, or whose root's first child, has more than one child.
WITH usable AS (
  SELECT url, fetched_at, body FROM chain_fetches
  WHERE status = 200 AND (CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END)
), cur AS (
  SELECT url, body FROM (
    SELECT url, body, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, body DESC) AS rn
    FROM usable) WHERE rn = 1
)
SELECT CAST(count(*) FILTER (WHERE
  COALESCE(CASE WHEN json_type(body, '$.chain.evolves_to') = 'ARRAY' THEN json_array_length(body, '$.chain.evolves_to') END, 0) > 1
  OR COALESCE(CASE WHEN json_type(body, '$.chain.evolves_to[0].evolves_to') = 'ARRAY' THEN json_array_length(body, '$.chain.evolves_to[0].evolves_to') END, 0) > 1
) AS BIGINT) AS answer
FROM cur

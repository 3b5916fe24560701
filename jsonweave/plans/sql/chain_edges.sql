-- Edges of the first three levels, each child paired with every grandchild of its chain.
WITH ccur AS (
  SELECT url, fetched_at, body FROM (
    SELECT url, fetched_at, body,
      row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, body DESC) AS rn
    FROM chain_fetches
    WHERE status = 200 AND (CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END))
  WHERE rn = 1
),
chains AS (
  SELECT url, CASE WHEN json_type(body, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(body, '$.id') AS INTEGER) END AS id, json_extract_string(body, '$.chain.species.name') AS root, body FROM ccur
), kids AS (
  SELECT c.id, c.url, c.root, CAST(k.key AS INTEGER) AS kpos, json_extract_string(k.value, '$.species.name') AS kid, k.value AS kv
  FROM chains c, json_each(CASE WHEN json_type(c.body, '$.chain.evolves_to') = 'ARRAY' THEN json_extract(c.body, '$.chain.evolves_to') ELSE '[]' END) AS k
), grand AS (
  SELECT k.id, k.url, k.kid, json_extract_string(g.value, '$.species.name') AS g
  FROM kids k, json_each(CASE WHEN json_type(k.kv, '$.evolves_to') = 'ARRAY' THEN json_extract(k.kv, '$.evolves_to') ELSE '[]' END) AS g
),
edges AS (
  SELECT id, url, root AS pre_evo, kid AS evolve FROM kids
  UNION ALL SELECT k.id, k.url, k.kid, g.g FROM kids k JOIN grand g ON k.url = g.url
)
SELECT id, pre_evo, evolve FROM edges

-- Chains per number of levels, with species and branching counts.
WITH ccur AS (
  SELECT url, fetched_at, body FROM (
    SELECT url, fetched_at, body,
      row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, body DESC) AS rn
    FROM chain_fetches
    WHERE status = 200 AND (CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END))
  WHERE rn = 1
),
nodes AS (
  SELECT * FROM (
    WITH RECURSIVE walk(url, species, level, node) AS (
      SELECT url, json_extract_string(body, '$.chain.species.name'), 0, json_extract(body, '$.chain')
      FROM ccur WHERE json_type(body, '$.chain') = 'OBJECT'
      UNION ALL
      SELECT w.url, json_extract_string(k.value, '$.species.name'), w.level + 1, k.value
      FROM walk w, json_each(CASE WHEN json_type(w.node, '$.evolves_to') = 'ARRAY' THEN json_extract(w.node, '$.evolves_to') ELSE '[]' END) AS k WHERE k.type <> 'NULL'
    ) SELECT * FROM walk)
), shape AS (SELECT url, count(*) AS species, max(level) + 1 AS levels FROM nodes GROUP BY url),
docs AS (
  SELECT c.url, coalesce(s.species, 0) AS species, CAST(coalesce(s.levels, 0) AS INTEGER) AS levels,
    coalesce(CASE WHEN json_type(c.body, '$.chain.evolves_to') = 'ARRAY' THEN json_array_length(c.body, '$.chain.evolves_to') END, 0) AS children,
    coalesce(CASE WHEN json_type(c.body, '$.chain.evolves_to[0].evolves_to') = 'ARRAY' THEN json_array_length(c.body, '$.chain.evolves_to[0].evolves_to') END, 0) AS fcc
  FROM ccur c LEFT JOIN shape s ON c.url = s.url
)
SELECT levels, CAST(count(*) AS BIGINT) AS chains, CAST(sum(species) AS BIGINT) AS species,
  CAST(count(*) FILTER (WHERE children > 1 OR fcc > 1) AS BIGINT) AS branching
FROM docs GROUP BY levels

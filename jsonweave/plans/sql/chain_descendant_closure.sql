-- Every ancestor-descendant pair along tree paths with its distance.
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
    WITH RECURSIVE walk(url, id, species, root, parent, level, node, ancestors) AS (
      SELECT url, CASE WHEN json_type(body, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(body, '$.id') AS INTEGER) END, json_extract_string(body, '$.chain.species.name'),
        json_extract_string(body, '$.chain.species.name'), CAST(NULL AS VARCHAR), 0, json_extract(body, '$.chain'), CAST([] AS VARCHAR[])
      FROM ccur WHERE json_type(body, '$.chain') = 'OBJECT'
      UNION ALL
      SELECT w.url, w.id, json_extract_string(k.value, '$.species.name'), w.root, w.species, w.level + 1, k.value,
        list_append(w.ancestors, w.species)
      FROM walk w, json_each(CASE WHEN json_type(w.node, '$.evolves_to') = 'ARRAY' THEN json_extract(w.node, '$.evolves_to') ELSE '[]' END) AS k WHERE k.type <> 'NULL'
    ) SELECT * FROM walk)
)
SELECT url, id, a.ancestor, species AS descendant, CAST(level - a.pos + 1 AS INTEGER) AS distance
FROM nodes, unnest(ancestors) WITH ORDINALITY AS a(ancestor, pos)

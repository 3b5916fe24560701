-- Default forms whose name is no species of any chain node.
WITH cur AS (
  SELECT url, fetched_at, body FROM (
    SELECT url, fetched_at, body,
      row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, body DESC) AS rn
    FROM entity_fetches
    WHERE status = 200 AND (CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END))
  WHERE rn = 1
),
ent AS (
  SELECT url,
    CASE WHEN json_type(body, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(body, '$.id') AS INTEGER) END AS id,
    CASE WHEN json_type(body, '$.name') = 'VARCHAR' THEN json_extract_string(body, '$.name') END AS name,
    CASE WHEN json_type(body, '$.is_default') = 'BOOLEAN' THEN CAST(json_extract(body, '$.is_default') AS BOOLEAN) END AS is_default,
    CASE WHEN json_type(body, '$.base_experience') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(body, '$.base_experience') AS INTEGER) END AS base_experience,
    CASE WHEN json_type(body, '$.height') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(body, '$.height') AS INTEGER) END AS height,
    CASE WHEN json_type(body, '$.species.name') = 'VARCHAR' THEN json_extract_string(body, '$.species.name') END AS species_name,
    CASE WHEN json_type(body, '$.species.url') = 'VARCHAR' THEN json_extract_string(body, '$.species.url') END AS species_url,
    CASE WHEN json_type(body, '$.types[0].type.name') = 'VARCHAR' THEN json_extract_string(body, '$.types[0].type.name') END AS type_1,
    CASE WHEN json_type(body, '$.types[1].type.name') = 'VARCHAR' THEN json_extract_string(body, '$.types[1].type.name') END AS type_2,
    CASE WHEN json_type(body, '$.types[0].type.url') = 'VARCHAR' THEN json_extract_string(body, '$.types[0].type.url') END AS url_type_1,
    CASE WHEN json_type(body, '$.types[1].type.url') = 'VARCHAR' THEN json_extract_string(body, '$.types[1].type.url') END AS url_type_2,
    CASE WHEN json_type(body, '$.stats[0].base_stat') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(body, '$.stats[0].base_stat') AS INTEGER) END AS hp,
    CASE WHEN json_type(body, '$.stats[1].base_stat') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(body, '$.stats[1].base_stat') AS INTEGER) END AS attack,
    CASE WHEN json_type(body, '$.stats[2].base_stat') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(body, '$.stats[2].base_stat') AS INTEGER) END AS defense,
    CASE WHEN json_type(body, '$.stats[3].base_stat') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(body, '$.stats[3].base_stat') AS INTEGER) END AS special_attack,
    CASE WHEN json_type(body, '$.stats[4].base_stat') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(body, '$.stats[4].base_stat') AS INTEGER) END AS special_defense,
    CASE WHEN json_type(body, '$.stats[5].base_stat') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(body, '$.stats[5].base_stat') AS INTEGER) END AS speed
  FROM cur
),
ccur AS (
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
SELECT url, name FROM ent WHERE is_default AND NOT EXISTS (SELECT 1 FROM nodes WHERE nodes.species = ent.name)

-- Child minus parent for the six stats over edges between default forms.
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
),
kept AS (
  SELECT e.* FROM edges e JOIN chains c ON e.url = c.url
  WHERE c.root IN (SELECT name FROM ent WHERE name IS NOT NULL)
), d AS (
  SELECT k.id, k.pre_evo, k.evolve, c.hp - p.hp AS hp, c.attack - p.attack AS attack, c.defense - p.defense AS defense, c.special_attack - p.special_attack AS special_attack, c.special_defense - p.special_defense AS special_defense, c.speed - p.speed AS speed
  FROM kept k JOIN ent p ON p.name = k.pre_evo AND p.is_default JOIN ent c ON c.name = k.evolve AND c.is_default
), scored AS (
  SELECT pre_evo, evolve, CASE WHEN hp = greatest(hp, attack, defense, special_attack, special_defense, speed) THEN 'hp' WHEN attack = greatest(hp, attack, defense, special_attack, special_defense, speed) THEN 'attack' WHEN defense = greatest(hp, attack, defense, special_attack, special_defense, speed) THEN 'defense' WHEN special_attack = greatest(hp, attack, defense, special_attack, special_defense, speed) THEN 'special_attack' WHEN special_defense = greatest(hp, attack, defense, special_attack, special_defense, speed) THEN 'special_defense' WHEN speed = greatest(hp, attack, defense, special_attack, special_defense, speed) THEN 'speed' END AS stats, greatest(hp, attack, defense, special_attack, special_defense, speed) AS value FROM d
)
SELECT id, pre_evo, evolve, hp, attack, defense, special_attack, special_defense, speed FROM d

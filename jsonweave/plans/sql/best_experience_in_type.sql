-- Default-form members of type dusk at their highest base experience.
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
tcur AS (
  SELECT url, fetched_at, body FROM (
    SELECT url, fetched_at, body,
      row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, body DESC) AS rn
    FROM type_fetches
    WHERE status = 200 AND (CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END))
  WHERE rn = 1
),
pages AS (
  SELECT url, fetched_at, body, CASE WHEN json_type(body, '$.name') = 'VARCHAR' THEN json_extract_string(body, '$.name') END AS type_name,
    CASE WHEN json_type(body, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(body, '$.id') AS INTEGER) END AS type_id FROM tcur
),
latest AS (
  SELECT type_name, type_id, body FROM (
    SELECT *, row_number() OVER (PARTITION BY type_name ORDER BY fetched_at DESC, url ASC) AS rn FROM pages WHERE type_name IS NOT NULL)
  WHERE rn = 1
), ddt AS (
  SELECT l.type_name, list(json_extract_string(d.value, '$.name') ORDER BY CAST(d.key AS INTEGER)) AS double_damage_to
  FROM latest l, json_each(CASE WHEN json_type(l.body, '$.damage_relations.double_damage_to') = 'ARRAY' THEN json_extract(l.body, '$.damage_relations.double_damage_to') ELSE '[]' END) AS d GROUP BY l.type_name
), mem AS (
  SELECT p.type_name, json_extract_string(m.value, '$.creature.url') AS member_url,
    json_extract_string(m.value, '$.creature.name') AS member_name, CASE WHEN json_type(m.value, '$.slot') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(m.value, '$.slot') AS INTEGER) END AS slot
  FROM pages p, json_each(CASE WHEN json_type(p.body, '$.creature') = 'ARRAY' THEN json_extract(p.body, '$.creature') ELSE '[]' END) AS m WHERE p.type_name IS NOT NULL
), tdoc AS (
  SELECT l.type_name, l.type_id, coalesce(d.double_damage_to, []) AS double_damage_to,
    CAST((SELECT count(DISTINCT member_url) FROM mem WHERE mem.type_name = l.type_name) AS BIGINT) AS members,
    CAST((SELECT count(*) FROM pages p WHERE p.type_name = l.type_name) AS BIGINT) AS pages
  FROM latest l LEFT JOIN ddt d ON l.type_name = d.type_name
),
joined AS (
  SELECT DISTINCT ON (e.url) e.name, e.base_experience FROM ent e JOIN mem m ON e.url = m.member_url
  WHERE m.type_name = 'dusk' AND e.is_default
)
SELECT name AS creature, base_experience FROM joined WHERE base_experience = (SELECT max(base_experience) FROM joined)

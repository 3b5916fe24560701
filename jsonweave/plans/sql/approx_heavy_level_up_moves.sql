-- Level-up moves making up at least one percent of all level-up details of default forms.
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
flat AS (
  SELECT c.url, CAST(m.key AS INTEGER) AS move_index, CAST(d.key AS INTEGER) AS detail_index,
    json_extract_string(m.value, '$.move.name') AS move,
    json_extract_string(d.value, '$.move_learn_method.name') AS method,
    CASE WHEN json_type(d.value, '$.level_learned_at') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(d.value, '$.level_learned_at') AS INTEGER) END AS level,
    json_extract_string(d.value, '$.version_group.name') AS version_group
  FROM cur c, json_each(CASE WHEN json_type(c.body, '$.moves') = 'ARRAY' THEN json_extract(c.body, '$.moves') ELSE '[]' END) AS m, json_each(CASE WHEN json_type(m.value, '$.version_group_details') = 'ARRAY' THEN json_extract(m.value, '$.version_group_details') ELSE '[]' END) AS d
),
lvl AS (
  SELECT f.url, f.move FROM flat f JOIN ent e ON f.url = e.url WHERE e.is_default AND f.method = 'level-up'
)
SELECT move, count(*) / (SELECT count(*) FROM lvl) AS share_estimate FROM lvl
WHERE move IS NOT NULL GROUP BY move HAVING count(*) / (SELECT count(*) FROM lvl) >= 0.01

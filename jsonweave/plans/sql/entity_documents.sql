-- Current entity bodies (latest usable fetch per url, ties to the greatest body), decoded
-- strictly: a value of another JSON kind than declared gives NULL for that field only.
WITH usable AS (
  SELECT url, fetched_at, body FROM entity_fetches
  WHERE status = 200 AND (CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END)
), cur AS (
  SELECT url, body FROM (
    SELECT url, body, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, body DESC) AS rn
    FROM usable) WHERE rn = 1
)
SELECT url,
  CASE WHEN json_type(body, '$.id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$.id') AS INTEGER) END AS id,
  CASE WHEN json_type(body, '$.name') = 'VARCHAR' THEN json_extract_string(body, '$.name') END AS name,
  CASE WHEN json_type(body, '$.is_default') = 'BOOLEAN' THEN CAST(json_extract(body, '$.is_default') AS BOOLEAN) END AS is_default,
  CASE WHEN json_type(body, '$.base_experience') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$.base_experience') AS INTEGER) END AS base_experience,
  CASE WHEN json_type(body, '$.height') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$.height') AS INTEGER) END AS height,
  CASE WHEN json_type(body, '$.weight') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$.weight') AS INTEGER) END AS weight,
  CASE WHEN json_type(body, '$.species.name') = 'VARCHAR' THEN json_extract_string(body, '$.species.name') END AS species_name,
  CASE WHEN json_type(body, '$.types[0].type.name') = 'VARCHAR' THEN json_extract_string(body, '$.types[0].type.name') END AS type_1,
  CASE WHEN json_type(body, '$.types[1].type.name') = 'VARCHAR' THEN json_extract_string(body, '$.types[1].type.name') END AS type_2,
  CASE WHEN json_type(body, '$.stats[0].base_stat') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$.stats[0].base_stat') AS INTEGER) END AS hp,
  CASE WHEN json_type(body, '$.stats[1].base_stat') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$.stats[1].base_stat') AS INTEGER) END AS attack,
  CASE WHEN json_type(body, '$.stats[2].base_stat') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$.stats[2].base_stat') AS INTEGER) END AS defense,
  CASE WHEN json_type(body, '$.stats[3].base_stat') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$.stats[3].base_stat') AS INTEGER) END AS special_attack,
  CASE WHEN json_type(body, '$.stats[4].base_stat') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$.stats[4].base_stat') AS INTEGER) END AS special_defense,
  CASE WHEN json_type(body, '$.stats[5].base_stat') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$.stats[5].base_stat') AS INTEGER) END AS speed,
  CAST(COALESCE(CASE WHEN json_type(body, '$.moves') = 'ARRAY' THEN json_array_length(body, '$.moves') END, 0) AS INTEGER) AS n_moves
FROM cur

-- Type members whose entity url has no usable fetch.
WITH tcur AS (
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
members AS (SELECT type_name, member_url, min(member_name) AS member_name FROM mem
  WHERE member_url IS NOT NULL GROUP BY type_name, member_url)
SELECT type_name, member_url, member_name FROM members m
WHERE NOT EXISTS (SELECT 1 FROM entity_fetches f WHERE f.url = m.member_url AND f.status = 200
  AND (CASE WHEN json_valid(f.body) THEN json_type(f.body) = 'OBJECT' ELSE false END))

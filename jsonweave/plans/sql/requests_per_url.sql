-- Requests, distinct urls, failures and the most requested url per fetch log.
WITH logs AS (
  SELECT 'entity' AS kind, * FROM entity_fetches
  UNION ALL SELECT 'chain', * FROM chain_fetches
  UNION ALL SELECT 'type', * FROM type_fetches
), per_url AS (
  SELECT kind, url, count(*) AS n,
    count(*) FILTER (WHERE NOT COALESCE(status = 200 AND (CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END), false)) AS bad
  FROM logs GROUP BY kind, url
), top AS (
  SELECT kind, url, n, row_number() OVER (PARTITION BY kind ORDER BY n DESC, url ASC) AS rn FROM per_url
)
SELECT p.kind, CAST(sum(p.n) AS BIGINT) AS requests, CAST(count(*) AS BIGINT) AS urls,
  CAST(sum(bad) AS BIGINT) AS failed, sum(p.n) / count(*) AS ratio,
  any_value(t.url) AS top_url, CAST(any_value(t.n) AS BIGINT) AS top_requests
FROM per_url p JOIN (SELECT kind, url, n FROM top WHERE rn = 1) t ON p.kind = t.kind
GROUP BY p.kind

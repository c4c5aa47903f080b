-- NULL counts of the nine required fields.
WITH r AS (
  SELECT row_number() OVER () AS rid, * FROM (SELECT * FROM billing_requests)
), c AS (
  SELECT rid, request_id, customer_id, server_time, operations,
         unnest(contrib) AS c, generate_subscripts(contrib, 1) AS ci
  FROM r
), v AS (
  SELECT rid, ci, request_id, customer_id, server_time, operations,
         c.type AS action, c.user_index AS user_index, c.actions AS actions, unnest(c."values") AS v
  FROM c
), f AS (
  SELECT *, v.type AS kind, v."Value" AS value, v.occurrences AS occ,
         CASE WHEN count(*) OVER w = count(v.occurrences) OVER w THEN sum(abs(CAST(v.occurrences AS BIGINT))) OVER w END AS total
  FROM v
  WINDOW w AS (PARTITION BY rid, ci)
), cc AS (
  SELECT unnest(contrib) AS c FROM billing_requests
)
SELECT 'server_time' AS field, count(*) FILTER (WHERE server_time IS NULL) AS null_count FROM billing_requests
UNION ALL SELECT 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM billing_requests
UNION ALL SELECT 'operations', count(*) FILTER (WHERE operations IS NULL) FROM billing_requests
UNION ALL SELECT 'contrib.type', count(*) FILTER (WHERE c.type IS NULL) FROM cc
UNION ALL SELECT 'contrib.user_index', count(*) FILTER (WHERE c.user_index IS NULL) FROM cc
UNION ALL SELECT 'contrib.actions', count(*) FILTER (WHERE c.actions IS NULL) FROM cc
UNION ALL SELECT 'contrib.values.type', count(*) FILTER (WHERE kind IS NULL) FROM f
UNION ALL SELECT 'contrib.values.Value', count(*) FILTER (WHERE value IS NULL) FROM f
UNION ALL SELECT 'contrib.values.occurrences', count(*) FILTER (WHERE occ IS NULL) FROM f

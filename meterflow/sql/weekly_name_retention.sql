-- Exact numbers of names in both weeks, only in the earlier, and only in the later.
WITH r AS (
  SELECT row_number() OVER () AS rid, * FROM (SELECT * FROM billing_requests UNION ALL SELECT * FROM billing_requests_late)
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
), sl AS (
  SELECT rid, customer_id AS app_id, server_time, CAST(epoch_ms(server_time) AS DATE) AS date, kind, value,
         CAST(occ AS BIGINT) AS cnt,
         CAST(occ AS DOUBLE) / CASE WHEN kind IN (3, 4) THEN nullif(total, 0) ELSE 1 END * operations AS ops
  FROM f
  WHERE (action = 1 AND kind = 1 AND actions > 0) OR (action = 2 AND kind = 2) OR (action = 3 AND kind IN (3, 4))
), n AS (
  SELECT DISTINCT app_id, CAST(date_trunc('week', date) AS DATE) AS week, kind, value FROM sl WHERE value IS NOT NULL
), w AS (
  SELECT DISTINCT app_id, week FROM n
), p AS (
  SELECT a.app_id, a.week AS week_a, b.week AS week_b FROM w a JOIN w b ON a.app_id = b.app_id AND a.week < b.week
), names AS (
  SELECT p.*, n.kind, n.value, bool_or(n.week = p.week_a) AS in_a, bool_or(n.week = p.week_b) AS in_b
  FROM p JOIN n ON n.app_id = p.app_id AND n.week IN (p.week_a, p.week_b)
  GROUP BY ALL
)
SELECT app_id, week_a, week_b, count(*) FILTER (in_a AND in_b) AS kept, count(*) FILTER (NOT in_b) AS dropped, count(*) FILTER (NOT in_a) AS added
FROM names GROUP BY ALL

-- Every app's traffic and strict usage.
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
), sl AS (
  SELECT rid, customer_id AS app_id, server_time, CAST(epoch_ms(server_time) AS DATE) AS date, kind, value,
         CAST(occ AS BIGINT) AS cnt,
         CAST(occ AS DOUBLE) / CASE WHEN kind IN (3, 4) THEN nullif(total, 0) ELSE 1 END * operations AS ops
  FROM f
  WHERE (action = 1 AND kind = 1 AND actions > 0) OR (action = 2 AND kind = 2) OR (action = 3 AND kind IN (3, 4))
), pr AS (
  SELECT r.rid, r.customer_id AS app_id, r.server_time, r.operations,
         coalesce(s.cnt, 0) AS cnt, coalesce(s.ops, 0.0) AS ops, coalesce(s.ops_n, 0) AS ops_n
  FROM r LEFT JOIN (SELECT rid, sum(cnt) AS cnt, sum(ops) AS ops, count(ops) AS ops_n FROM sl GROUP BY rid) s ON s.rid = r.rid
), p AS (
  SELECT app_id, count(*) AS requests, count(DISTINCT CAST(epoch_ms(server_time) AS DATE)) AS active_days,
         sum(cnt) AS cnt, sum(ops) AS ops
  FROM pr GROUP BY app_id
)
SELECT a.app_id, a.app_name, coalesce(p.requests, 0) AS requests, CAST(coalesce(p.active_days, 0) AS INTEGER) AS active_days,
       CAST(coalesce(p.cnt, 0) AS BIGINT) AS cnt, coalesce(p.ops, 0.0) AS ops
FROM apps a LEFT JOIN p ON p.app_id = a.app_id

-- Permissive usage lines; date stays in epoch ms.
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
         CASE WHEN count(*) OVER w = count(v.occurrences) OVER w THEN sum(CAST(v.occurrences AS BIGINT)) OVER w END AS total
  FROM v
  WINDOW w AS (PARTITION BY rid, ci)
), pl AS (
  SELECT rid, customer_id AS app_id, server_time, kind, value, CAST(occ AS BIGINT) AS cnt,
         CASE WHEN kind IN (3, 4) THEN CAST(occ AS DOUBLE) * operations / CAST(total AS DOUBLE)
              ELSE CAST(occ AS DOUBLE) * operations END AS ops
  FROM f
  WHERE action IN (1, 2, 3) AND kind IN (1, 2, 3, 4)
)
SELECT app_id, server_time AS date, kind, value, cnt, ops FROM pl

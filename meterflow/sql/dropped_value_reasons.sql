-- Values per app and reason they are not billed.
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
), x AS (
  SELECT customer_id AS app_id, occ,
         CASE WHEN action IS NULL OR kind IS NULL OR occ IS NULL OR (action = 1 AND kind = 1 AND actions IS NULL) THEN 'null_field'
              WHEN action NOT IN (1, 2, 3) THEN 'unknown_action'
              WHEN kind NOT IN (1, 2, 3, 4) THEN 'unknown_kind'
              WHEN action = 1 AND kind = 1 AND actions <= 0 THEN 'track_without_actions'
              WHEN NOT ((action = 1 AND kind = 1 AND actions > 0) OR (action = 2 AND kind = 2) OR (action = 3 AND kind IN (3, 4))) THEN 'mismatched_kind'
              ELSE 'kept' END AS reason
  FROM f
)
SELECT app_id, reason, count(*) AS n_values, CAST(coalesce(sum(occ), 0) AS BIGINT) AS occurrences FROM x GROUP BY ALL

-- States of advance contributions.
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
)
SELECT request_id, server_time, customer_id, operations, action, user_index, actions, kind, value, occ AS occurrences FROM f WHERE action = 2 AND kind = 2

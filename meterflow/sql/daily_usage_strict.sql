-- Strict daily usage: flatten both levels with a row and contribution index,
-- take the absolute total per contribution from a window (NULL if any count is NULL),
-- keep the three billable pairings and sum per app, UTC day, kind and name.
WITH r AS (
  SELECT row_number() OVER () AS rid, * FROM billing_requests
), c AS (
  SELECT rid, customer_id, server_time, operations,
         unnest(contrib) AS c, generate_subscripts(contrib, 1) AS ci
  FROM r
), v AS (
  SELECT rid, ci, customer_id, server_time, operations,
         c.type AS action, c.actions AS actions, unnest(c."values") AS v
  FROM c
), f AS (
  SELECT *, v.type AS kind, v."Value" AS value, v.occurrences AS occ,
         CASE WHEN count(*) OVER w = count(v.occurrences) OVER w
              THEN sum(abs(CAST(v.occurrences AS BIGINT))) OVER w END AS total
  FROM v
  WINDOW w AS (PARTITION BY rid, ci)
)
SELECT customer_id AS app_id, CAST(epoch_ms(server_time) AS DATE) AS date, kind, value,
       CAST(sum(occ) AS BIGINT) AS cnt,
       sum(CAST(occ AS DOUBLE) / CASE WHEN kind IN (3, 4) THEN nullif(total, 0) ELSE 1 END
           * operations) AS ops
FROM f
WHERE (action = 1 AND kind = 1 AND actions > 0) OR (action = 2 AND kind = 2)
   OR (action = 3 AND kind IN (3, 4))
GROUP BY ALL

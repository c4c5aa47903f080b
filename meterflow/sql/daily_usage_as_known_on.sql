-- Strict daily usage of distinct requests, by every day from which a line of the group is known.
WITH r AS (
  SELECT row_number() OVER () AS rid, * FROM (SELECT DISTINCT * FROM (SELECT * FROM billing_requests UNION ALL SELECT * FROM billing_requests_late))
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
  SELECT rid, request_id, customer_id AS app_id, server_time, CAST(epoch_ms(server_time) AS DATE) AS date, kind, value,
         CAST(occ AS BIGINT) AS cnt,
         CAST(occ AS DOUBLE) / CASE WHEN kind IN (3, 4) THEN nullif(total, 0) ELSE 1 END * operations AS ops
  FROM f
  WHERE (action = 1 AND kind = 1 AND actions > 0) OR (action = 2 AND kind = 2) OR (action = 3 AND kind IN (3, 4))
), k AS (
  SELECT customer_id, server_time, request_id, min(received_at) AS received FROM request_receipts GROUP BY ALL
), known AS (
  SELECT sl.*, CAST(epoch_ms(coalesce(k.received, sl.server_time)) AS DATE) AS known_from
  FROM sl LEFT JOIN k ON sl.app_id = k.customer_id AND sl.server_time = k.server_time AND sl.request_id IS NOT DISTINCT FROM k.request_id
), days AS (
  SELECT DISTINCT app_id, date, kind, value, known_from FROM known
)
SELECT d.app_id, d.date, d.kind, d.value, d.known_from,
       (SELECT min(n.known_from) FROM days n WHERE n.app_id = d.app_id AND n.date = d.date AND n.kind = d.kind
          AND n.value IS NOT DISTINCT FROM d.value AND n.known_from > d.known_from) AS known_until,
       CAST(sum(l.cnt) AS BIGINT) AS cnt, sum(l.ops) AS ops
FROM days d JOIN known l
  ON l.app_id = d.app_id AND l.date = d.date AND l.kind = d.kind AND l.value IS NOT DISTINCT FROM d.value AND l.known_from <= d.known_from
GROUP BY d.app_id, d.date, d.kind, d.value, d.known_from

-- Invoices of March 2026 from valid distinct requests, with what is quarantined or missing beside them.
WITH every AS (
  SELECT *,
    CASE WHEN server_time IS NULL THEN 'server_time'
         WHEN customer_id IS NULL THEN 'customer_id'
         WHEN operations IS NULL THEN 'operations'
         WHEN len(list_filter(contrib, lambda c: c.type IS NULL)) > 0 THEN 'contrib.type'
         WHEN len(list_filter(contrib, lambda c: c.user_index IS NULL)) > 0 THEN 'contrib.user_index'
         WHEN len(list_filter(contrib, lambda c: c.actions IS NULL)) > 0 THEN 'contrib.actions'
         WHEN len(list_filter(flatten(list_transform(contrib, lambda c: coalesce(c."values", []))), lambda v: v.type IS NULL)) > 0 THEN 'contrib.values.type'
         WHEN len(list_filter(flatten(list_transform(contrib, lambda c: coalesce(c."values", []))), lambda v: v."Value" IS NULL)) > 0 THEN 'contrib.values.Value'
         WHEN len(list_filter(flatten(list_transform(contrib, lambda c: coalesce(c."values", []))), lambda v: v.occurrences IS NULL)) > 0 THEN 'contrib.values.occurrences'
    END AS reason
  FROM (SELECT DISTINCT * FROM (SELECT * FROM billing_requests UNION ALL SELECT * FROM billing_requests_late))
  WHERE server_time >= epoch_ms(TIMESTAMP '2026-03-01') AND server_time < epoch_ms(TIMESTAMP '2026-04-01')
), r AS (
  SELECT row_number() OVER () AS rid, * FROM every WHERE reason IS NULL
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
), billed AS (
  SELECT app_id, sum(cnt) AS cnt, sum(ops) AS ops FROM sl GROUP BY ALL
), sent AS (
  SELECT customer_id AS app_id, count(*) FILTER (reason IS NULL) AS requests, count(*) FILTER (reason IS NOT NULL) AS quarantined,
         sum(operations) FILTER (reason IS NOT NULL) AS quarantined_operations
  FROM every GROUP BY ALL
), lost AS (
  SELECT app_id, count(*) AS missing, sum(operations) AS missing_operations
  FROM (
WITH logs AS (
  SELECT customer_id, server_time, request_id, count(*) AS n, max(operations) AS ops
  FROM (SELECT * FROM billing_requests UNION ALL SELECT * FROM billing_requests_late)
  GROUP BY ALL
), receipts AS (
  SELECT customer_id, server_time, request_id, count(*) AS n, max(operations) AS ops
  FROM request_receipts GROUP BY ALL
)
SELECT coalesce(l.customer_id, r.customer_id) AS app_id, coalesce(l.server_time, r.server_time) AS server_time,
       coalesce(l.request_id, r.request_id) AS request_id,
       CASE WHEN r.n IS NULL THEN 'logs' ELSE 'receipts' END AS found_in,
       coalesce(l.n, r.n) AS copies, coalesce(l.ops, r.ops) AS operations
FROM logs l FULL JOIN receipts r
  ON l.customer_id = r.customer_id AND l.server_time = r.server_time AND l.request_id IS NOT DISTINCT FROM r.request_id
WHERE l.n IS NULL OR r.n IS NULL
  )
  WHERE found_in = 'receipts' AND server_time >= epoch_ms(TIMESTAMP '2026-03-01') AND server_time < epoch_ms(TIMESTAMP '2026-04-01')
  GROUP BY ALL
)
SELECT app_id, apps.app_name,
       coalesce(requests, 0) AS requests, CAST(coalesce(cnt, 0) AS BIGINT) AS cnt, coalesce(ops, 0.0) AS ops,
       coalesce(quarantined, 0) AS quarantined, CAST(coalesce(quarantined_operations, 0) AS BIGINT) AS quarantined_operations,
       coalesce(missing, 0) AS missing, CAST(coalesce(missing_operations, 0) AS BIGINT) AS missing_operations
FROM sent FULL JOIN lost USING (app_id) LEFT JOIN billed USING (app_id) LEFT JOIN apps USING (app_id)

-- Requests on one side only: each side grouped on its own, then a full join on the identity.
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

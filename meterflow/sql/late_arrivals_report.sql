-- Re-delivered and new rows of the late delivery per app and day.
WITH m AS (SELECT DISTINCT * FROM billing_requests),
l AS (
  SELECT l.customer_id AS app_id, CAST(epoch_ms(l.server_time) AS DATE) AS date,
         EXISTS (SELECT 1 FROM m WHERE m.request_id IS NOT DISTINCT FROM l.request_id
                 AND m.server_time IS NOT DISTINCT FROM l.server_time AND m.customer_id IS NOT DISTINCT FROM l.customer_id
                 AND m.contrib IS NOT DISTINCT FROM l.contrib AND m.operations IS NOT DISTINCT FROM l.operations) AS redelivered
  FROM billing_requests_late l
),
g AS (SELECT app_id, date, count(*) AS late_rows, count(*) FILTER (WHERE redelivered) AS redelivered FROM l GROUP BY ALL),
s AS (SELECT DISTINCT customer_id AS app_id, CAST(epoch_ms(server_time) AS DATE) AS date FROM billing_requests)
SELECT g.app_id, g.date, g.late_rows, g.redelivered, g.late_rows - g.redelivered AS new_rows, s.app_id IS NOT NULL AS day_seen
FROM g LEFT JOIN s ON s.app_id = g.app_id AND s.date = g.date

-- Apps ranked by their share of request rows.
WITH p AS (SELECT customer_id AS app_id, count(*) AS requests FROM billing_requests GROUP BY 1)
SELECT app_id, requests, requests / sum(requests) OVER () AS share,
       CAST(row_number() OVER (ORDER BY requests DESC, app_id ASC) AS INTEGER) AS rank FROM p

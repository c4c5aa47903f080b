-- Rows, ids, contributions and operations per app and day.
SELECT customer_id AS app_id, CAST(epoch_ms(server_time) AS DATE) AS date, count(*) AS requests,
       count(DISTINCT request_id) AS distinct_ids, CAST(sum(coalesce(len(contrib), 0)) AS BIGINT) AS contributions,
       CAST(sum(operations) AS BIGINT) AS operations
FROM billing_requests GROUP BY ALL

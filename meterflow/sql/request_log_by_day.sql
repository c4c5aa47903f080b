-- Distinct request rows of both deliveries with their UTC day.
SELECT DISTINCT *, CAST(epoch_ms(server_time) AS DATE) AS date
FROM (SELECT * FROM billing_requests UNION ALL SELECT * FROM billing_requests_late)

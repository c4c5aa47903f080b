-- Request ids delivered more than once, and whether copies agree.
WITH u AS (
  SELECT *, 0 AS is_late FROM billing_requests UNION ALL SELECT *, 1 FROM billing_requests_late
)
SELECT request_id, count(*) AS copies, CAST(sum(is_late) AS BIGINT) AS in_late, count(DISTINCT server_time) AS distinct_times,
       count(DISTINCT (server_time, customer_id, contrib, operations)) = 1 AS identical
FROM u WHERE request_id IS NOT NULL GROUP BY request_id HAVING count(*) > 1

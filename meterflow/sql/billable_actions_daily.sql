-- Contributions and actions per app, day and action.
WITH c AS (
  SELECT request_id, server_time, customer_id, operations, unnest(contrib) AS c FROM billing_requests
)
SELECT customer_id AS app_id, CAST(epoch_ms(server_time) AS DATE) AS date, c.type AS action, count(*) AS contributions,
       CAST(coalesce(sum(c.actions), 0) AS BIGINT) AS actions, count(*) FILTER (WHERE c.actions > 0) AS external
FROM c GROUP BY ALL

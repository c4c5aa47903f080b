-- One row per contribution.
WITH c AS (
  SELECT request_id, server_time, customer_id, operations, unnest(contrib) AS c FROM billing_requests
)
SELECT request_id, server_time, customer_id, operations, c.type AS action, c.user_index AS user_index,
       c.actions AS actions, c."values" AS "values" FROM c

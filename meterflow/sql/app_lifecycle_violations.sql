-- Requests before app creation or after deletion.
WITH j AS (
  SELECT a.app_id, r.operations,
         r.server_time < epoch_ms(a.created_at) AS before_c,
         coalesce(r.server_time > epoch_ms(a.deleted_at), false) AS after_d
  FROM billing_requests r JOIN apps a ON a.app_id = r.customer_id
)
SELECT app_id, count(*) FILTER (WHERE before_c) AS before_created, count(*) FILTER (WHERE after_d) AS after_deleted,
       CAST(sum(operations) AS BIGINT) AS operations
FROM j WHERE before_c OR after_d GROUP BY app_id

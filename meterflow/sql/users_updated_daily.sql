-- Users updated and billable users per app and day.
WITH r AS (SELECT row_number() OVER () AS rid, * FROM billing_requests),
c AS (SELECT rid, unnest(contrib) AS c FROM r),
u AS (SELECT rid, count(DISTINCT c.user_index) AS users,
             count(DISTINCT c.user_index) FILTER (WHERE c.actions > 0) AS billable FROM c GROUP BY rid)
SELECT r.customer_id AS app_id, CAST(epoch_ms(r.server_time) AS DATE) AS date, count(*) AS requests,
       CAST(coalesce(sum(u.users), 0) AS BIGINT) AS users, CAST(coalesce(sum(u.billable), 0) AS BIGINT) AS billable_users
FROM r LEFT JOIN u ON u.rid = r.rid GROUP BY ALL

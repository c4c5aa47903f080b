-- Value count and occurrence totals per contribution.
WITH c AS (
  SELECT request_id, server_time, customer_id, operations, unnest(contrib) AS c FROM billing_requests
), t AS (
  SELECT customer_id, server_time, c.type AS action, c.user_index AS user_index,
         CAST(coalesce(len(c."values"), 0) AS INTEGER) AS n_values,
         CASE WHEN c."values" IS NULL OR len(c."values") = 0 THEN 0
              WHEN list_count(c."values") > 0 AND len(list_filter(c."values", lambda x: x.occurrences IS NULL)) > 0 THEN NULL
              ELSE list_sum(list_transform(c."values", lambda x: abs(CAST(x.occurrences AS BIGINT)))) END AS abs_total,
         CASE WHEN c."values" IS NULL OR len(c."values") = 0 THEN 0
              WHEN len(list_filter(c."values", lambda x: x.occurrences IS NULL)) > 0 THEN NULL
              ELSE list_sum(list_transform(c."values", lambda x: CAST(x.occurrences AS BIGINT))) END AS signed_total
  FROM c
)
SELECT customer_id, server_time, action, user_index, n_values, CAST(abs_total AS BIGINT) AS abs_total,
       CAST(signed_total AS BIGINT) AS signed_total FROM t

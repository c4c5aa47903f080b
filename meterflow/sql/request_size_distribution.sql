-- Requests per number of contributions.
WITH r AS (SELECT row_number() OVER () AS rid, * FROM billing_requests),
c AS (SELECT rid, unnest(contrib) AS c FROM r),
s AS (SELECT rid, sum(coalesce(len(c."values"), 0)) AS n, max(coalesce(len(c."values"), 0)) AS m FROM c GROUP BY rid)
SELECT CAST(len(r.contrib) AS INTEGER) AS contributions, count(*) AS requests, CAST(coalesce(sum(s.n), 0) AS BIGINT) AS "values",
       CAST(coalesce(max(s.m), 0) AS INTEGER) AS max_values
FROM r LEFT JOIN s ON s.rid = r.rid GROUP BY ALL

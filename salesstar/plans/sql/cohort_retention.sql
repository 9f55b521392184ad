WITH a AS (SELECT DISTINCT client_id, date_trunc('month', invoice_date) AS m FROM invoice WHERE client_id IS NOT NULL),
c AS (SELECT client_id, MIN(m) AS cohort FROM a GROUP BY client_id),
s AS (SELECT cohort, COUNT(*) AS size FROM c GROUP BY cohort),
last AS (SELECT MAX(m) AS lm FROM a),
grid AS (SELECT cohort, size, UNNEST(range(0, CAST(date_diff('month', cohort, lm) AS BIGINT) + 1)) AS off FROM s, last),
act AS (SELECT c.cohort, date_diff('month', c.cohort, a.m) AS off, COUNT(*) AS k FROM a JOIN c USING (client_id) GROUP BY 1, 2)
SELECT strftime(grid.cohort, '%Y-%m') AS cohort_month, CAST(grid.off AS INTEGER) AS month_offset, CAST(size AS BIGINT) AS cohort_size,
       CAST(COALESCE(k, 0) AS BIGINT) AS active_clients, CAST(COALESCE(k, 0) AS DOUBLE) / size AS retention
FROM grid LEFT JOIN act ON act.cohort = grid.cohort AND act.off = grid.off

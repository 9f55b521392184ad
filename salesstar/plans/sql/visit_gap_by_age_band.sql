WITH v AS (SELECT DISTINCT client_id, invoice_date FROM invoice WHERE client_id IS NOT NULL),
g AS (SELECT client_id, date_diff('day', LAG(invoice_date) OVER (PARTITION BY client_id ORDER BY invoice_date), invoice_date) AS gap FROM v),
b AS (SELECT CASE WHEN birth_date IS NULL OR birth_date > DATE '2026-07-01' THEN '65+'
     WHEN (CAST(strftime(DATE '2026-07-01', '%Y%m%d') AS BIGINT) - CAST(strftime(birth_date, '%Y%m%d') AS BIGINT)) // 10000 <= 5 THEN '0-5'
     WHEN (CAST(strftime(DATE '2026-07-01', '%Y%m%d') AS BIGINT) - CAST(strftime(birth_date, '%Y%m%d') AS BIGINT)) // 10000 <= 12 THEN '6-12'
     WHEN (CAST(strftime(DATE '2026-07-01', '%Y%m%d') AS BIGINT) - CAST(strftime(birth_date, '%Y%m%d') AS BIGINT)) // 10000 <= 17 THEN '13-17'
     WHEN (CAST(strftime(DATE '2026-07-01', '%Y%m%d') AS BIGINT) - CAST(strftime(birth_date, '%Y%m%d') AS BIGINT)) // 10000 <= 24 THEN '18-24'
     WHEN (CAST(strftime(DATE '2026-07-01', '%Y%m%d') AS BIGINT) - CAST(strftime(birth_date, '%Y%m%d') AS BIGINT)) // 10000 <= 34 THEN '25-34'
     WHEN (CAST(strftime(DATE '2026-07-01', '%Y%m%d') AS BIGINT) - CAST(strftime(birth_date, '%Y%m%d') AS BIGINT)) // 10000 <= 44 THEN '35-44'
     WHEN (CAST(strftime(DATE '2026-07-01', '%Y%m%d') AS BIGINT) - CAST(strftime(birth_date, '%Y%m%d') AS BIGINT)) // 10000 <= 54 THEN '45-54'
     WHEN (CAST(strftime(DATE '2026-07-01', '%Y%m%d') AS BIGINT) - CAST(strftime(birth_date, '%Y%m%d') AS BIGINT)) // 10000 <= 64 THEN '55-64'
     ELSE '65+' END AS age_band, gap FROM g JOIN client c ON c.id = g.client_id WHERE gap IS NOT NULL)
SELECT age_band, CAST(COUNT(*) AS BIGINT) AS gaps, AVG(gap) AS mean_gap, CAST(quantile_disc(gap, 0.5) AS INTEGER) AS median_gap,
       CAST(MAX(gap) AS INTEGER) AS max_gap
FROM b GROUP BY age_band

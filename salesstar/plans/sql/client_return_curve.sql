WITH band AS (
    SELECT DISTINCT ON (id) id, birth_date, (20260701 - CAST(strftime(birth_date, '%Y%m%d') AS BIGINT)) // 10000 AS age FROM client
),
labelled AS (
    SELECT id, CASE WHEN birth_date IS NULL OR birth_date > DATE '2026-07-01' THEN '65+' WHEN age <= 5 THEN '0-5' WHEN age <= 12 THEN '6-12'
        WHEN age <= 17 THEN '13-17' WHEN age <= 24 THEN '18-24' WHEN age <= 34 THEN '25-34' WHEN age <= 44 THEN '35-44' WHEN age <= 54 THEN '45-54'
        WHEN age <= 64 THEN '55-64' ELSE '65+' END AS age_band FROM band
),
visit AS (
    SELECT client_id, invoice_date, lead(invoice_date) OVER (PARTITION BY client_id ORDER BY invoice_date) AS next
    FROM (SELECT DISTINCT client_id, invoice_date FROM invoice)
),
cases AS (
    SELECT age_band, coalesce(next, (SELECT max(invoice_date) FROM invoice)) - invoice_date AS days, next IS NOT NULL AS back
    FROM visit JOIN labelled ON client_id = id
),
step AS (
    SELECT r.age_band, r.days, r.returns, (SELECT count(*) FROM cases c WHERE c.age_band = r.age_band AND c.days >= r.days) AS at_risk
    FROM (SELECT age_band, days, count(*) AS returns FROM cases WHERE back GROUP BY ALL) r
)
SELECT a.age_band, a.days, a.at_risk, a.returns, 1 - product(1 - b.returns / b.at_risk) AS return_chance
FROM step a JOIN step b ON a.age_band = b.age_band AND b.days <= a.days GROUP BY ALL

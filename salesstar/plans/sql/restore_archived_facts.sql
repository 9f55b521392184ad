WITH inv AS (SELECT DISTINCT * FROM invoice),
lin AS (SELECT DISTINCT * FROM invoice_line WHERE quantity IS NOT NULL AND unit_price IS NOT NULL AND discount IS NOT NULL),
visit AS (
    SELECT invoice_date, early, invoice_date - lag(invoice_date) OVER (PARTITION BY client_id ORDER BY invoice_date) AS gap
    FROM (SELECT client_id, invoice_date, bool_or(recorded_at < TIMESTAMP '2026-01-01') AS early FROM inv WHERE client_id IS NOT NULL GROUP BY ALL)
),
daily AS (
    SELECT invoice_date, product_id, bool_or(i.recorded_at < TIMESTAMP '2026-01-01') AS early, sum(quantity) AS q, sum(quantity * unit_price - discount) AS net
    FROM lin l JOIN inv i ON l.invoice_id = i.id WHERE product_id IN (SELECT id FROM product) GROUP BY ALL
),
fact AS (
    SELECT 'fact_visit' AS fact_name, invoice_date, early, coalesce(gap, 0) AS gap, NULL AS q, NULL AS net FROM visit UNION ALL
    SELECT 'fact_daily_sales', invoice_date, early, NULL, q, net FROM daily
)
SELECT fact_name, CAST(strftime(invoice_date, '%Y%m%d') AS BIGINT) AS date_id, count(*) FILTER (early) AS archived_rows, count(*) FILTER (NOT early) AS new_rows,
       CAST(sum(gap) AS BIGINT) AS gap_total, CAST(sum(q) AS BIGINT) AS quantity_total, CAST(sum(net) AS DECIMAL(18,2)) AS net_total
FROM fact WHERE invoice_date BETWEEN DATE '2025-11-01' AND DATE '2025-12-31' GROUP BY ALL

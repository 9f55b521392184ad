WITH inv AS (SELECT DISTINCT * FROM invoice),
lin AS (SELECT DISTINCT * FROM invoice_line),
sl AS (
    SELECT l.id AS line_id, l.invoice_id, l.product_id, l.quantity, l.unit_price, l.discount,
           l.quantity * l.unit_price - l.discount AS net, i.invoice_date, i.client_id
    FROM lin l JOIN inv i ON l.invoice_id = i.id
    WHERE l.quantity IS NOT NULL AND l.unit_price IS NOT NULL AND l.discount IS NOT NULL
)
SELECT age_band, sex, CAST(COUNT(DISTINCT client_id) AS BIGINT) AS clients, CAST(COUNT(DISTINCT invoice_id) AS BIGINT) AS invoices,
       CAST(SUM(quantity) AS BIGINT) AS quantity_sold, CAST(SUM(net) AS DECIMAL(18,2)) AS net_amount
FROM (SELECT sl.*, CASE WHEN birth_date IS NULL OR birth_date > DATE '2026-07-01' THEN '65+'
     WHEN (CAST(strftime(DATE '2026-07-01', '%Y%m%d') AS BIGINT) - CAST(strftime(birth_date, '%Y%m%d') AS BIGINT)) // 10000 <= 5 THEN '0-5'
     WHEN (CAST(strftime(DATE '2026-07-01', '%Y%m%d') AS BIGINT) - CAST(strftime(birth_date, '%Y%m%d') AS BIGINT)) // 10000 <= 12 THEN '6-12'
     WHEN (CAST(strftime(DATE '2026-07-01', '%Y%m%d') AS BIGINT) - CAST(strftime(birth_date, '%Y%m%d') AS BIGINT)) // 10000 <= 17 THEN '13-17'
     WHEN (CAST(strftime(DATE '2026-07-01', '%Y%m%d') AS BIGINT) - CAST(strftime(birth_date, '%Y%m%d') AS BIGINT)) // 10000 <= 24 THEN '18-24'
     WHEN (CAST(strftime(DATE '2026-07-01', '%Y%m%d') AS BIGINT) - CAST(strftime(birth_date, '%Y%m%d') AS BIGINT)) // 10000 <= 34 THEN '25-34'
     WHEN (CAST(strftime(DATE '2026-07-01', '%Y%m%d') AS BIGINT) - CAST(strftime(birth_date, '%Y%m%d') AS BIGINT)) // 10000 <= 44 THEN '35-44'
     WHEN (CAST(strftime(DATE '2026-07-01', '%Y%m%d') AS BIGINT) - CAST(strftime(birth_date, '%Y%m%d') AS BIGINT)) // 10000 <= 54 THEN '45-54'
     WHEN (CAST(strftime(DATE '2026-07-01', '%Y%m%d') AS BIGINT) - CAST(strftime(birth_date, '%Y%m%d') AS BIGINT)) // 10000 <= 64 THEN '55-64'
     ELSE '65+' END AS age_band, upper(trim(c.sex)) AS sex FROM sl JOIN client c ON c.id = sl.client_id)
GROUP BY age_band, sex

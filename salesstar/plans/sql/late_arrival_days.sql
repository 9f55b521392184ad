WITH inv AS (SELECT DISTINCT * FROM invoice),
lin AS (SELECT DISTINCT * FROM invoice_line),
sl AS (
    SELECT l.id AS line_id, l.invoice_id, l.product_id, l.quantity, l.unit_price, l.discount,
           l.quantity * l.unit_price - l.discount AS net, i.invoice_date, i.client_id
    FROM lin l JOIN inv i ON l.invoice_id = i.id
    WHERE l.quantity IS NOT NULL AND l.unit_price IS NOT NULL AND l.discount IS NOT NULL
)
SELECT CAST(strftime(invoice_date, '%Y%m%d') AS BIGINT) AS date_id, CAST(COUNT(*) AS BIGINT) AS invoices,
       CAST(SUM(CASE WHEN CAST(recorded_at AS DATE) > invoice_date THEN 1 ELSE 0 END) AS BIGINT) AS late_invoices,
       CAST(MAX(date_diff('day', invoice_date, CAST(recorded_at AS DATE))) AS INTEGER) AS max_delay_days
FROM inv GROUP BY invoice_date HAVING SUM(CASE WHEN CAST(recorded_at AS DATE) > invoice_date THEN 1 ELSE 0 END) > 0

WITH inv AS (SELECT DISTINCT * FROM invoice),
lin AS (SELECT DISTINCT * FROM invoice_line),
sl AS (
    SELECT l.id AS line_id, l.invoice_id, l.product_id, l.quantity, l.unit_price, l.discount,
           l.quantity * l.unit_price - l.discount AS net, i.invoice_date, i.client_id
    FROM lin l JOIN inv i ON l.invoice_id = i.id
    WHERE l.quantity IS NOT NULL AND l.unit_price IS NOT NULL AND l.discount IS NOT NULL
)
SELECT product_id, CAST(COUNT(*) AS BIGINT) AS lines, CAST(SUM(quantity * unit_price) AS DECIMAL(18,2)) AS gross_amount,
       CAST(SUM(discount) AS DECIMAL(18,2)) AS discount_amount,
       CASE WHEN SUM(quantity * unit_price) <> 0 THEN CAST(SUM(discount) AS DOUBLE) / CAST(SUM(quantity * unit_price) AS DOUBLE) END AS discount_share
FROM sl GROUP BY product_id

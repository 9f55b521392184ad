WITH inv AS (SELECT DISTINCT * FROM invoice),
lin AS (SELECT DISTINCT * FROM invoice_line),
sl AS (
    SELECT l.id AS line_id, l.invoice_id, l.product_id, l.quantity, l.unit_price, l.discount,
           l.quantity * l.unit_price - l.discount AS net, i.invoice_date, i.client_id
    FROM lin l JOIN inv i ON l.invoice_id = i.id
    WHERE l.quantity IS NOT NULL AND l.unit_price IS NOT NULL AND l.discount IS NOT NULL
),
b AS (SELECT DISTINCT invoice_id, product_id FROM sl)
SELECT a.product_id AS product_a, c.product_id AS product_b, CAST(COUNT(*) AS BIGINT) AS invoices
FROM b a JOIN b c ON a.invoice_id = c.invoice_id AND a.product_id < c.product_id
GROUP BY a.product_id, c.product_id HAVING COUNT(*) >= 10

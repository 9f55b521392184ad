WITH inv AS (SELECT DISTINCT * FROM invoice),
lin AS (SELECT DISTINCT * FROM invoice_line),
sl AS (
    SELECT l.id AS line_id, l.invoice_id, l.product_id, l.quantity, l.unit_price, l.discount,
           l.quantity * l.unit_price - l.discount AS net, i.invoice_date, i.client_id
    FROM lin l JOIN inv i ON l.invoice_id = i.id
    WHERE l.quantity IS NOT NULL AND l.unit_price IS NOT NULL AND l.discount IS NOT NULL
),
b AS (SELECT DISTINCT product_id, client_id FROM sl WHERE client_id IS NOT NULL)
SELECT product_id, CAST(COUNT(*) AS BIGINT) AS buyers, COUNT(*) / (SELECT COUNT(DISTINCT client_id) FROM b) AS penetration
FROM b GROUP BY product_id

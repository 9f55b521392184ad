WITH inv AS (SELECT DISTINCT * FROM invoice),
lin AS (SELECT DISTINCT * FROM invoice_line),
sl AS (
    SELECT l.id AS line_id, l.invoice_id, l.product_id, l.quantity, l.unit_price, l.discount,
           l.quantity * l.unit_price - l.discount AS net, i.invoice_date, i.client_id
    FROM lin l JOIN inv i ON l.invoice_id = i.id
    WHERE l.quantity IS NOT NULL AND l.unit_price IS NOT NULL AND l.discount IS NOT NULL
),
last AS (SELECT product_id, MAX(invoice_date) AS d FROM sl WHERE invoice_date <= DATE '2026-07-01' GROUP BY product_id)
SELECT p.id AS product_id, p.name, last.d AS last_sold_date FROM product p LEFT JOIN last ON last.product_id = p.id
WHERE last.d IS NULL OR last.d <= DATE '2026-07-01' - INTERVAL 90 DAY

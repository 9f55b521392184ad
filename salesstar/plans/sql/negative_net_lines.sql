WITH inv AS (SELECT DISTINCT * FROM invoice),
lin AS (SELECT DISTINCT * FROM invoice_line),
sl AS (
    SELECT l.id AS line_id, l.invoice_id, l.product_id, l.quantity, l.unit_price, l.discount,
           l.quantity * l.unit_price - l.discount AS net, i.invoice_date, i.client_id
    FROM lin l JOIN inv i ON l.invoice_id = i.id
    WHERE l.quantity IS NOT NULL AND l.unit_price IS NOT NULL AND l.discount IS NOT NULL
)
SELECT id, invoice_id, product_id, quantity, unit_price, discount, CAST(quantity * unit_price - discount AS DECIMAL(18,2)) AS net
FROM lin WHERE quantity IS NOT NULL AND unit_price IS NOT NULL AND discount IS NOT NULL AND quantity * unit_price - discount < 0

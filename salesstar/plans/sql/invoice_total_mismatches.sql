WITH inv AS (SELECT DISTINCT * FROM invoice),
lin AS (SELECT DISTINCT * FROM invoice_line),
sl AS (
    SELECT l.id AS line_id, l.invoice_id, l.product_id, l.quantity, l.unit_price, l.discount,
           l.quantity * l.unit_price - l.discount AS net, i.invoice_date, i.client_id
    FROM lin l JOIN inv i ON l.invoice_id = i.id
    WHERE l.quantity IS NOT NULL AND l.unit_price IS NOT NULL AND l.discount IS NOT NULL
),
t AS (SELECT invoice_id, SUM(quantity * unit_price - discount) AS total
      FROM lin WHERE quantity IS NOT NULL AND unit_price IS NOT NULL AND discount IS NOT NULL GROUP BY invoice_id)
SELECT i.id, i.total_amount AS stored_total, CAST(t.total AS DECIMAL(18,2)) AS line_total,
       CAST(i.total_amount - t.total AS DECIMAL(18,2)) AS difference
FROM inv i JOIN t ON t.invoice_id = i.id WHERE i.total_amount <> t.total

WITH inv AS (SELECT DISTINCT * FROM invoice),
lin AS (SELECT DISTINCT * FROM invoice_line),
sl AS (
    SELECT l.id AS line_id, l.invoice_id, l.product_id, l.quantity, l.unit_price, l.discount,
           l.quantity * l.unit_price - l.discount AS net, i.invoice_date, i.client_id
    FROM lin l JOIN inv i ON l.invoice_id = i.id
    WHERE l.quantity IS NOT NULL AND l.unit_price IS NOT NULL AND l.discount IS NOT NULL
),
u AS (SELECT invoice_id, COUNT(*) AS n, SUM(quantity) AS q FROM lin
      WHERE quantity IS NOT NULL AND unit_price IS NOT NULL AND discount IS NOT NULL GROUP BY invoice_id)
SELECT CAST(COALESCE(u.n, 0) AS BIGINT) AS lines, CAST(COUNT(*) AS BIGINT) AS invoices, CAST(COALESCE(SUM(u.q), 0) AS BIGINT) AS units
FROM inv i LEFT JOIN u ON u.invoice_id = i.id GROUP BY COALESCE(u.n, 0)

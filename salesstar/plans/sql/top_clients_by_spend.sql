WITH inv AS (SELECT DISTINCT * FROM invoice),
lin AS (SELECT DISTINCT * FROM invoice_line),
sl AS (
    SELECT l.id AS line_id, l.invoice_id, l.product_id, l.quantity, l.unit_price, l.discount,
           l.quantity * l.unit_price - l.discount AS net, i.invoice_date, i.client_id
    FROM lin l JOIN inv i ON l.invoice_id = i.id
    WHERE l.quantity IS NOT NULL AND l.unit_price IS NOT NULL AND l.discount IS NOT NULL
),
c AS (SELECT client_id, SUM(net) AS n, COUNT(DISTINCT invoice_id) AS k FROM sl WHERE client_id IS NOT NULL GROUP BY client_id),
r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY n DESC, client_id) AS rk FROM c)
SELECT CAST(rk AS INTEGER) AS rank, client_id, CAST(n AS DECIMAL(18,2)) AS net_amount, CAST(k AS BIGINT) AS invoices FROM r WHERE rk <= 100

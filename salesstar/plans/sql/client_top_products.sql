WITH inv AS (SELECT DISTINCT * FROM invoice),
lin AS (SELECT DISTINCT * FROM invoice_line),
sl AS (
    SELECT l.id AS line_id, l.invoice_id, l.product_id, l.quantity, l.unit_price, l.discount,
           l.quantity * l.unit_price - l.discount AS net, i.invoice_date, i.client_id
    FROM lin l JOIN inv i ON l.invoice_id = i.id
    WHERE l.quantity IS NOT NULL AND l.unit_price IS NOT NULL AND l.discount IS NOT NULL
),
t AS (SELECT client_id, product_id, SUM(quantity) AS q FROM sl WHERE client_id IS NOT NULL GROUP BY client_id, product_id),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY client_id ORDER BY q DESC, product_id) AS rk FROM t)
SELECT client_id, CAST(rk AS INTEGER) AS rank, product_id, CAST(q AS BIGINT) AS quantity_sold FROM r WHERE rk <= 3

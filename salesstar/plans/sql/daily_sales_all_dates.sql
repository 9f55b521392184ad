WITH inv AS (SELECT DISTINCT * FROM invoice),
lin AS (SELECT DISTINCT * FROM invoice_line),
sl AS (
    SELECT l.id AS line_id, l.invoice_id, l.product_id, l.quantity, l.unit_price, l.discount,
           l.quantity * l.unit_price - l.discount AS net, i.invoice_date, i.client_id
    FROM lin l JOIN inv i ON l.invoice_id = i.id
    WHERE l.quantity IS NOT NULL AND l.unit_price IS NOT NULL AND l.discount IS NOT NULL
),
daily AS (
    SELECT invoice_date, product_id, SUM(quantity) AS q, SUM(net) AS n, SUM(discount) AS d,
           (2 * SUM(CAST(unit_price * 100 AS BIGINT)) + COUNT(*)) // (2 * COUNT(*)) AS mean_cents
    FROM sl WHERE product_id IN (SELECT id FROM product)
    GROUP BY invoice_date, product_id
)
SELECT CAST(strftime(invoice_date, '%Y%m%d') AS BIGINT) AS date_id, CAST(product_id AS BIGINT) AS product_id, CAST(q AS INTEGER) AS quantity_sold,
       CAST(n AS DECIMAL(9,2)) AS net_amount, CAST(d AS DECIMAL(9,2)) AS discount_amount,
       CAST(CAST(mean_cents AS DECIMAL(18,0)) / 100 AS DECIMAL(9,2)) AS avg_unit_price
FROM daily

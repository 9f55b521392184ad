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
),
mo AS (SELECT year(invoice_date) AS y, month(invoice_date) AS m, product_id, SUM(q) AS q, SUM(n) AS n FROM daily GROUP BY 1, 2, 3),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY y, m ORDER BY n DESC, product_id) AS rk FROM mo)
SELECT CAST(y AS INTEGER) AS year, CAST(m AS INTEGER) AS month, CAST(rk AS INTEGER) AS rank, r.product_id, p.name,
       CAST(q AS BIGINT) AS quantity_sold, CAST(n AS DECIMAL(18,2)) AS net_amount
FROM r LEFT JOIN product p ON p.id = r.product_id WHERE rk <= 10

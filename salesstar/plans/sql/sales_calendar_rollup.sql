WITH inv AS (SELECT DISTINCT * FROM invoice),
lin AS (SELECT DISTINCT * FROM invoice_line),
sl AS (
    SELECT l.id AS line_id, l.invoice_id, l.product_id, l.quantity, l.unit_price, l.discount,
           l.quantity * l.unit_price - l.discount AS net, i.invoice_date, i.client_id
    FROM lin l JOIN inv i ON l.invoice_id = i.id
    WHERE l.quantity IS NOT NULL AND l.unit_price IS NOT NULL AND l.discount IS NOT NULL
)
SELECT CAST(y AS INTEGER) AS year, CAST(m AS INTEGER) AS month, CAST(d AS INTEGER) AS day,
       CASE WHEN d IS NOT NULL THEN 'day' WHEN m IS NOT NULL THEN 'month' WHEN y IS NOT NULL THEN 'year' ELSE 'all' END AS level,
       CAST(SUM(quantity) AS BIGINT) AS quantity_sold, CAST(SUM(net) AS DECIMAL(18,2)) AS net_amount,
       CAST(COUNT(DISTINCT invoice_id) AS BIGINT) AS invoices
FROM (SELECT year(invoice_date) AS y, month(invoice_date) AS m, day(invoice_date) AS d, quantity, net, invoice_id FROM sl)
GROUP BY ROLLUP (y, m, d)

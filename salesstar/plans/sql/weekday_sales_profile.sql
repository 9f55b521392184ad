WITH inv AS (SELECT DISTINCT * FROM invoice),
lin AS (SELECT DISTINCT * FROM invoice_line),
sl AS (
    SELECT l.id AS line_id, l.invoice_id, l.product_id, l.quantity, l.unit_price, l.discount,
           l.quantity * l.unit_price - l.discount AS net, i.invoice_date, i.client_id
    FROM lin l JOIN inv i ON l.invoice_id = i.id
    WHERE l.quantity IS NOT NULL AND l.unit_price IS NOT NULL AND l.discount IS NOT NULL
)
SELECT CAST(dayofweek(invoice_date) + 1 AS INTEGER) AS day_of_week, strftime(MIN(invoice_date), '%A') AS day_name,
       CAST(COUNT(DISTINCT invoice_date) AS BIGINT) AS dates, CAST(SUM(quantity) AS BIGINT) AS quantity_sold,
       CAST(SUM(net) AS DECIMAL(18,2)) AS net_amount, CAST(SUM(net) AS DOUBLE) / COUNT(DISTINCT invoice_date) AS avg_net_per_date
FROM sl GROUP BY dayofweek(invoice_date)

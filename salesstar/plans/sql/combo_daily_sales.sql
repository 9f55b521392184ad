WITH inv AS (SELECT DISTINCT * FROM invoice),
lin AS (SELECT DISTINCT * FROM invoice_line),
sl AS (
    SELECT l.id AS line_id, l.invoice_id, l.product_id, l.quantity, l.unit_price, l.discount,
           l.quantity * l.unit_price - l.discount AS net, i.invoice_date, i.client_id
    FROM lin l JOIN inv i ON l.invoice_id = i.id
    WHERE l.quantity IS NOT NULL AND l.unit_price IS NOT NULL AND l.discount IS NOT NULL
)
SELECT CAST(strftime(sl.invoice_date, '%Y%m%d') AS BIGINT) AS date_id, cp.combo_id, c.name AS combo_name, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(SUM(sl.quantity) AS BIGINT) AS quantity_sold, CAST(SUM(sl.net) AS DECIMAL(18,2)) AS net_amount
FROM sl JOIN (SELECT DISTINCT product_id, combo_id FROM combo_product) cp ON cp.product_id = sl.product_id
LEFT JOIN combo c ON c.id = cp.combo_id
GROUP BY sl.invoice_date, cp.combo_id, c.name

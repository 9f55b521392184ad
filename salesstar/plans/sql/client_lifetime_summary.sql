WITH inv AS (SELECT DISTINCT * FROM invoice),
lin AS (SELECT DISTINCT * FROM invoice_line),
sl AS (
    SELECT l.id AS line_id, l.invoice_id, l.product_id, l.quantity, l.unit_price, l.discount,
           l.quantity * l.unit_price - l.discount AS net, i.invoice_date, i.client_id
    FROM lin l JOIN inv i ON l.invoice_id = i.id
    WHERE l.quantity IS NOT NULL AND l.unit_price IS NOT NULL AND l.discount IS NOT NULL
),
a AS (SELECT client_id, MIN(invoice_date) AS f, MAX(invoice_date) AS l, COUNT(DISTINCT invoice_date) AS v, COUNT(DISTINCT id) AS n
      FROM inv WHERE client_id IS NOT NULL GROUP BY client_id),
s AS (SELECT client_id, SUM(net) AS net FROM sl WHERE client_id IS NOT NULL GROUP BY client_id)
SELECT c.id AS client_id, a.f AS first_purchase_date, a.l AS last_purchase_date, CAST(COALESCE(a.v, 0) AS BIGINT) AS visit_dates,
       CAST(COALESCE(a.n, 0) AS BIGINT) AS invoices, CAST(COALESCE(s.net, 0) AS DECIMAL(18,2)) AS net_amount,
       CASE WHEN a.v >= 2 THEN CAST(date_diff('day', a.f, a.l) AS DOUBLE) / (a.v - 1) END AS mean_gap_days
FROM (SELECT DISTINCT id FROM client) c LEFT JOIN a ON a.client_id = c.id LEFT JOIN s ON s.client_id = c.id

WITH inv AS (SELECT DISTINCT * FROM invoice),
run AS (SELECT DISTINCT invoice_date AS d, CAST(invoice_date AS TIMESTAMP) + INTERVAL 25 HOUR AS starts FROM inv),
loaded AS (
    SELECT r.d, i.client_id, MAX(e.invoice_date) AS previous
    FROM run r JOIN (SELECT DISTINCT client_id, invoice_date, recorded_at FROM inv) i ON i.invoice_date = r.d AND i.recorded_at < r.starts
    LEFT JOIN inv e ON e.client_id = i.client_id AND e.invoice_date < r.d AND e.recorded_at < r.starts
    WHERE i.client_id IS NOT NULL GROUP BY r.d, i.client_id
),
complete AS (
    SELECT client_id, invoice_date AS d, LAG(invoice_date) OVER (PARTITION BY client_id ORDER BY invoice_date) AS previous
    FROM (SELECT DISTINCT client_id, invoice_date FROM inv WHERE client_id IS NOT NULL)
),
visits AS (
    SELECT c.d, COUNT(l.d) AS loaded, COUNT(*) - COUNT(l.d) AS missed,
           COUNT(*) FILTER (WHERE l.d IS NOT NULL AND l.previous IS DISTINCT FROM c.previous) AS wrong
    FROM complete c LEFT JOIN loaded l ON l.d = c.d AND l.client_id = c.client_id GROUP BY c.d
),
sold AS (
    SELECT r.d, l.quantity AS q, l.quantity * l.unit_price - l.discount AS n,
           i.recorded_at < r.starts AND l.recorded_at < r.starts AS in_time
    FROM (SELECT DISTINCT * FROM invoice_line) l JOIN inv i ON i.id = l.invoice_id JOIN run r ON r.d = i.invoice_date
    WHERE l.quantity IS NOT NULL AND l.unit_price IS NOT NULL AND l.discount IS NOT NULL AND l.product_id IN (SELECT id FROM product)
),
sales AS (
    SELECT d, SUM(q) FILTER (WHERE in_time) AS q1, SUM(q) FILTER (WHERE NOT in_time) AS q2,
           SUM(n) FILTER (WHERE in_time) AS n1, SUM(n) FILTER (WHERE NOT in_time) AS n2
    FROM sold GROUP BY d
)
SELECT CAST(strftime(r.d, '%Y%m%d') AS BIGINT) AS date_id, COALESCE(v.loaded, 0) AS visits_loaded, COALESCE(v.missed, 0) AS visits_missed,
       COALESCE(v.wrong, 0) AS gaps_wrong, CAST(COALESCE(q1, 0) AS BIGINT) AS quantity_loaded, CAST(COALESCE(q2, 0) AS BIGINT) AS quantity_missed,
       CAST(COALESCE(n1, 0) AS DECIMAL(18,2)) AS net_loaded, CAST(COALESCE(n2, 0) AS DECIMAL(18,2)) AS net_missed
FROM run r LEFT JOIN visits v ON v.d = r.d LEFT JOIN sales s ON s.d = r.d

WITH inv AS (SELECT DISTINCT * FROM invoice),
lin AS (SELECT DISTINCT * FROM invoice_line),
sl AS (
    SELECT l.id AS line_id, l.invoice_id, l.product_id, l.quantity, l.unit_price, l.discount,
           l.quantity * l.unit_price - l.discount AS net, i.invoice_date, i.client_id
    FROM lin l JOIN inv i ON l.invoice_id = i.id
    WHERE l.quantity IS NOT NULL AND l.unit_price IS NOT NULL AND l.discount IS NOT NULL
),
base AS (SELECT client_id, date_diff('day', MAX(invoice_date), DATE '2026-07-01') AS r, COUNT(DISTINCT id) AS f
         FROM inv WHERE client_id IS NOT NULL AND invoice_date <= DATE '2026-07-01' GROUP BY client_id),
mon AS (SELECT client_id, SUM(net) AS m FROM sl WHERE client_id IS NOT NULL AND invoice_date <= DATE '2026-07-01' GROUP BY client_id),
x AS (SELECT base.client_id, r, f, CAST(COALESCE(m, 0) AS DECIMAL(18,2)) AS m FROM base LEFT JOIN mon USING (client_id)),
n AS (SELECT COUNT(*) AS n FROM x)
SELECT client_id, CAST(r AS INTEGER) AS recency_days, CAST(f AS BIGINT) AS frequency, m AS monetary,
       CAST(5 - (5 * (ROW_NUMBER() OVER (ORDER BY r, client_id) - 1)) // n AS INTEGER) AS r_score,
       CAST(5 - (5 * (ROW_NUMBER() OVER (ORDER BY f DESC, client_id) - 1)) // n AS INTEGER) AS f_score,
       CAST(5 - (5 * (ROW_NUMBER() OVER (ORDER BY m DESC, client_id) - 1)) // n AS INTEGER) AS m_score
FROM x, n

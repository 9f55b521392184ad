WITH run AS (SELECT CAST(unnest(generate_series(DATE '2026-03-08', DATE '2026-03-15', INTERVAL 1 DAY)) AS DATE) AS r),
inv AS (SELECT DISTINCT * FROM invoice),
lin AS (SELECT DISTINCT * FROM invoice_line WHERE quantity IS NOT NULL AND unit_price IS NOT NULL AND discount IS NOT NULL),
visit AS (
    SELECT r, client_id, invoice_date, invoice_date - lag(invoice_date) OVER (PARTITION BY r, client_id ORDER BY invoice_date) AS gap
    FROM (SELECT DISTINCT r, client_id, invoice_date FROM run JOIN inv ON recorded_at < r + INTERVAL 1 HOUR AND invoice_date < r
          WHERE client_id IS NOT NULL)
),
sold AS (
    SELECT r, i.invoice_date, i.client_id, l.* FROM run
    JOIN inv i ON i.recorded_at < r + INTERVAL 1 HOUR
    JOIN lin l ON l.invoice_id = i.id AND l.recorded_at < r + INTERVAL 1 HOUR
),
daily AS (
    SELECT r, invoice_date, product_id, SUM(quantity) AS q, SUM(quantity * unit_price - discount) AS net, SUM(discount) AS d,
           (2 * SUM(CAST(unit_price * 100 AS BIGINT)) + COUNT(*)) // (2 * COUNT(*)) AS mean_cents
    FROM sold WHERE invoice_date < r AND product_id IN (SELECT id FROM product) GROUP BY ALL
),
total AS (SELECT r, client_id, product_id, SUM(quantity) AS q FROM sold WHERE client_id IS NOT NULL GROUP BY ALL),
visits AS (
    SELECT a.r, count(*) FILTER (b.r IS NULL) AS added, count(*) FILTER (b.r IS NOT NULL AND a.gap IS DISTINCT FROM b.gap) AS changed
    FROM visit a LEFT JOIN visit b ON a.r = b.r + 1 AND a.client_id = b.client_id AND a.invoice_date = b.invoice_date GROUP BY a.r
),
sales AS (
    SELECT a.r, count(*) FILTER (b.r IS NULL) AS added,
           count(*) FILTER (b.r IS NOT NULL AND (a.q, a.net, a.d, a.mean_cents) IS DISTINCT FROM (b.q, b.net, b.d, b.mean_cents)) AS changed,
           SUM(a.net) - coalesce(SUM(b.net), 0) AS net
    FROM daily a LEFT JOIN daily b ON a.r = b.r + 1 AND a.product_id IS NOT DISTINCT FROM b.product_id AND a.invoice_date = b.invoice_date GROUP BY a.r
),
totals AS (
    SELECT a.r, count(*) FILTER (b.r IS NULL OR a.q <> b.q) AS changed
    FROM total a LEFT JOIN total b ON a.r = b.r + 1 AND a.client_id = b.client_id AND a.product_id IS NOT DISTINCT FROM b.product_id GROUP BY a.r
)
SELECT run.r AS run_date, v.added AS visits_added, v.changed AS gaps_changed, s.added AS sales_added, s.changed AS sales_changed,
       CAST(s.net AS DECIMAL(18,2)) AS net_change, t.changed AS totals_changed
FROM run JOIN visits v USING (r) JOIN sales s USING (r) JOIN totals t USING (r) WHERE run.r > DATE '2026-03-08'

WITH gone AS (SELECT DISTINCT id FROM client WHERE id % 50 = 0),
cli AS (SELECT DISTINCT ON (id) id, id IN (SELECT id FROM gone) AS hit FROM client),
inv AS (SELECT DISTINCT ON (id) id, invoice_date, client_id, coalesce(client_id IN (SELECT id FROM gone), false) AS hit FROM invoice),
lin AS (SELECT DISTINCT ON (id) * FROM invoice_line),
line_hits AS (SELECT l.id, coalesce(i.hit, false) AS hit FROM lin l LEFT JOIN inv i ON l.invoice_id = i.id),
visit AS (SELECT DISTINCT client_id, invoice_date, hit FROM inv WHERE client_id IS NOT NULL AND invoice_date BETWEEN DATE '2025-07-01' AND DATE '2026-06-30'),
pair AS (SELECT DISTINCT i.client_id, l.product_id, i.hit FROM lin l JOIN inv i ON l.invoice_id = i.id
         WHERE i.client_id IS NOT NULL AND l.quantity IS NOT NULL AND l.unit_price IS NOT NULL AND l.discount IS NOT NULL),
flagged AS (
    SELECT 'client' AS table_name, hit FROM cli UNION ALL
    SELECT 'dim_client', hit FROM cli UNION ALL
    SELECT 'invoice', hit FROM inv UNION ALL
    SELECT 'invoice_line', hit FROM line_hits UNION ALL
    SELECT 'fact_visit', hit FROM visit WHERE invoice_date >= DATE '2026-01-01' UNION ALL
    SELECT 'fact_visit_archive', hit FROM visit WHERE invoice_date < DATE '2026-01-01' UNION ALL
    SELECT 'fact_client_product', hit FROM pair
)
SELECT table_name, count(*) FILTER (hit) AS rows_erased, count(*) FILTER (NOT hit) AS rows_left FROM flagged GROUP BY table_name

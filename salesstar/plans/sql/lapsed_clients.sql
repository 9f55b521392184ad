SELECT client_id, MAX(invoice_date) AS last_purchase_date, CAST(date_diff('day', MAX(invoice_date), DATE '2026-07-01') AS INTEGER) AS days_since
FROM invoice WHERE client_id IS NOT NULL AND invoice_date <= DATE '2026-07-01' GROUP BY client_id
HAVING date_diff('day', MAX(invoice_date), DATE '2026-07-01') > 60

WITH v AS (SELECT DISTINCT client_id, invoice_date FROM invoice WHERE client_id IS NOT NULL)
SELECT CAST(client_id AS BIGINT) AS client_id, CAST(strftime(invoice_date, '%Y%m%d') AS BIGINT) AS date_id,
       CAST(date_diff('day', LAG(invoice_date) OVER (PARTITION BY client_id ORDER BY invoice_date), invoice_date) AS INTEGER)
           AS days_since_last_purchase
FROM v

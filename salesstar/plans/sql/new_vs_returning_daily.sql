WITH v AS (SELECT DISTINCT client_id, invoice_date FROM invoice WHERE client_id IS NOT NULL),
f AS (SELECT client_id, MIN(invoice_date) AS first_date FROM v GROUP BY client_id)
SELECT CAST(strftime(invoice_date, '%Y%m%d') AS BIGINT) AS date_id, CAST(SUM(CASE WHEN invoice_date = first_date THEN 1 ELSE 0 END) AS BIGINT) AS new_clients,
       CAST(SUM(CASE WHEN invoice_date = first_date THEN 0 ELSE 1 END) AS BIGINT) AS returning_clients
FROM v JOIN f USING (client_id) GROUP BY invoice_date

WITH inv AS (SELECT DISTINCT id FROM invoice),
used AS (SELECT id AS n FROM inv UNION ALL SELECT invoice_id FROM invoice_line),
marks AS (SELECT id FROM inv UNION ALL SELECT MIN(n) - 1 FROM used UNION ALL SELECT MAX(n) + 1 FROM used),
runs AS (SELECT id + 1 AS first_number, LEAD(id) OVER (ORDER BY id) - 1 AS last_number FROM marks),
orphan AS (SELECT DISTINCT * FROM invoice_line WHERE invoice_id NOT IN (SELECT id FROM inv))
SELECT CAST(first_number AS BIGINT) AS first_number, CAST(last_number AS BIGINT) AS last_number,
       CAST(last_number - first_number + 1 AS BIGINT) AS numbers, COUNT(o.id) AS lines,
       CAST(COALESCE(SUM(o.quantity * o.unit_price - o.discount), 0) AS DECIMAL(18,2)) AS net_amount
FROM runs LEFT JOIN orphan o ON o.invoice_id BETWEEN first_number AND last_number
WHERE last_number >= first_number
GROUP BY first_number, last_number

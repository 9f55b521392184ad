WITH sold AS (
    SELECT l.*, i.invoice_date FROM (SELECT DISTINCT * FROM invoice_line) l JOIN (SELECT DISTINCT * FROM invoice) i ON l.invoice_id = i.id
    WHERE l.quantity IS NOT NULL AND l.unit_price IS NOT NULL
),
extract AS (SELECT product_id, last_day(invoice_date) AS day, arg_max(unit_price, id) AS price FROM sold GROUP BY ALL),
change AS (
    SELECT * FROM (SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY day) AS before FROM extract) WHERE before IS NULL OR before <> price
),
period AS (SELECT product_id, day AS valid_from, lead(day) OVER (PARTITION BY product_id ORDER BY day) - 1 AS valid_to, price FROM change)
SELECT p.product_id, valid_from, valid_to, price AS list_price, count(s.id) AS lines, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity_sold,
       CAST(coalesce(sum(quantity * (price - unit_price)), 0) AS DECIMAL(18,2)) AS below_list
FROM period p LEFT JOIN sold s ON s.product_id = p.product_id AND s.invoice_date >= valid_from AND s.invoice_date <= coalesce(valid_to, DATE '9999-12-31')
GROUP BY ALL

WITH inv AS (SELECT DISTINCT * FROM invoice),
lin AS (SELECT DISTINCT * FROM invoice_line),
sl AS (
    SELECT l.id AS line_id, l.invoice_id, l.product_id, l.quantity, l.unit_price, l.discount,
           l.quantity * l.unit_price - l.discount AS net, i.invoice_date, i.client_id
    FROM lin l JOIN inv i ON l.invoice_id = i.id
    WHERE l.quantity IS NOT NULL AND l.unit_price IS NOT NULL AND l.discount IS NOT NULL
)
SELECT p.id AS product_id, p.price AS list_price,
       CAST(SUM(CASE WHEN l.unit_price < p.price THEN 1 ELSE 0 END) AS BIGINT) AS lines_below,
       CAST(SUM(CASE WHEN l.unit_price = p.price THEN 1 ELSE 0 END) AS BIGINT) AS lines_at,
       CAST(SUM(CASE WHEN l.unit_price > p.price THEN 1 ELSE 0 END) AS BIGINT) AS lines_above,
       MIN(l.unit_price) AS min_unit_price, MAX(l.unit_price) AS max_unit_price
FROM lin l JOIN product p ON p.id = l.product_id
WHERE l.unit_price IS NOT NULL AND p.price IS NOT NULL GROUP BY p.id, p.price

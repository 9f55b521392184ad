WITH n AS (SELECT id AS product_id, lower(trim(regexp_replace(nfc_normalize(name), '\s+', ' ', 'g'))) AS normalised_name FROM product),
g AS (SELECT normalised_name, COUNT(DISTINCT product_id) AS group_size, MIN(product_id) AS first_id FROM n GROUP BY normalised_name HAVING COUNT(DISTINCT product_id) >= 2)
SELECT n.product_id, n.normalised_name, CAST(g.group_size AS BIGINT) AS group_size, g.first_id FROM n JOIN g USING (normalised_name)

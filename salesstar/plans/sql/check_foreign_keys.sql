SELECT DISTINCT * FROM (
    SELECT 'invoice' AS child_table, CAST(id AS VARCHAR) AS child_id, 'client_id' AS column_name, CAST(client_id AS BIGINT) AS missing_value
    FROM invoice WHERE client_id IS NOT NULL AND client_id NOT IN (SELECT id FROM client WHERE id IS NOT NULL)
    UNION ALL SELECT 'invoice_line', CAST(id AS VARCHAR), 'product_id', product_id
    FROM invoice_line WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM product WHERE id IS NOT NULL)
    UNION ALL SELECT 'invoice_line', CAST(id AS VARCHAR), 'invoice_id', invoice_id
    FROM invoice_line WHERE invoice_id IS NOT NULL AND invoice_id NOT IN (SELECT id FROM invoice WHERE id IS NOT NULL)
    UNION ALL SELECT 'combo_product', CAST(product_id AS VARCHAR), 'product_id', product_id
    FROM combo_product WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM product WHERE id IS NOT NULL)
    UNION ALL SELECT 'combo_product', CAST(product_id AS VARCHAR), 'combo_id', combo_id
    FROM combo_product WHERE combo_id IS NOT NULL AND combo_id NOT IN (SELECT id FROM combo WHERE id IS NOT NULL)
)

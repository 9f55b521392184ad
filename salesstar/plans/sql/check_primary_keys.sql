SELECT table_name, key_value, CAST(row_count AS BIGINT) AS row_count FROM (
    SELECT 'product' AS table_name, COALESCE(CAST(id AS VARCHAR), 'NULL') AS key_value, COUNT(*) AS row_count, bool_or(id IS NULL) AS has_null FROM product GROUP BY id
    UNION ALL SELECT 'combo', COALESCE(CAST(id AS VARCHAR), 'NULL'), COUNT(*), bool_or(id IS NULL) FROM combo GROUP BY id
    UNION ALL SELECT 'client', COALESCE(CAST(id AS VARCHAR), 'NULL'), COUNT(*), bool_or(id IS NULL) FROM client GROUP BY id
    UNION ALL SELECT 'invoice', COALESCE(CAST(id AS VARCHAR), 'NULL'), COUNT(*), bool_or(id IS NULL) FROM invoice GROUP BY id
    UNION ALL SELECT 'invoice_line', COALESCE(CAST(id AS VARCHAR), 'NULL'), COUNT(*), bool_or(id IS NULL) FROM invoice_line GROUP BY id
    UNION ALL SELECT 'combo_product', COALESCE(CAST(product_id AS VARCHAR), 'NULL') || '|' || COALESCE(CAST(combo_id AS VARCHAR), 'NULL'),
        COUNT(*), bool_or(product_id IS NULL OR combo_id IS NULL) FROM combo_product GROUP BY product_id, combo_id
) WHERE has_null OR row_count > 1

SELECT * FROM (
    SELECT 'product' AS table_name, id, 'name' AS column_name, 55 AS declared_size, CAST(length(name) AS INTEGER) AS actual_length FROM product WHERE length(name) > 55
    UNION ALL SELECT 'combo', id, 'name', 55, CAST(length(name) AS INTEGER) FROM combo WHERE length(name) > 55
    UNION ALL SELECT 'client', id, 'email', 65, CAST(length(email) AS INTEGER) FROM client WHERE length(email) > 65
    UNION ALL SELECT 'client', id, 'name', 55, CAST(length(name) AS INTEGER) FROM client WHERE length(name) > 55
    UNION ALL SELECT 'client', id, 'sex', 1, CAST(length(sex) AS INTEGER) FROM client WHERE length(sex) > 1
)

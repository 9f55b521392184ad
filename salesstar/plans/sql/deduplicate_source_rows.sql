SELECT 'invoice' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_read, CAST(COUNT(DISTINCT id) AS BIGINT) AS rows_kept,
       CAST(COUNT(*) - COUNT(DISTINCT id) AS BIGINT) AS copies_removed FROM invoice
UNION ALL SELECT 'invoice_line', COUNT(*), COUNT(DISTINCT id), COUNT(*) - COUNT(DISTINCT id) FROM invoice_line

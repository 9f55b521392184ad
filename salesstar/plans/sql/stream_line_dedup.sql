SELECT DISTINCT * FROM invoice_line

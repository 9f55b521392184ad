WITH span AS (SELECT MIN(invoice_date) AS a, MAX(invoice_date) AS b FROM invoice),
d AS (SELECT CAST(UNNEST(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS calendar_date FROM span)
SELECT CAST(strftime(calendar_date, '%Y%m%d') AS BIGINT) AS id, calendar_date,
       CAST(day(calendar_date) AS INTEGER) AS day, CAST(month(calendar_date) AS INTEGER) AS month,
       CAST(year(calendar_date) AS INTEGER) AS year, strftime(calendar_date, '%A') AS day_name,
       strftime(calendar_date, '%B') AS month_name, CAST(dayofweek(calendar_date) + 1 AS INTEGER) AS day_of_week
FROM d

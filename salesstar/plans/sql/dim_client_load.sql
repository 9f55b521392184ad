SELECT id, name, sex, birth_date, CASE WHEN birth_date IS NULL OR birth_date > DATE '2026-03-15' THEN '65+'
     WHEN (CAST(strftime(DATE '2026-03-15', '%Y%m%d') AS BIGINT) - CAST(strftime(birth_date, '%Y%m%d') AS BIGINT)) // 10000 <= 5 THEN '0-5'
     WHEN (CAST(strftime(DATE '2026-03-15', '%Y%m%d') AS BIGINT) - CAST(strftime(birth_date, '%Y%m%d') AS BIGINT)) // 10000 <= 12 THEN '6-12'
     WHEN (CAST(strftime(DATE '2026-03-15', '%Y%m%d') AS BIGINT) - CAST(strftime(birth_date, '%Y%m%d') AS BIGINT)) // 10000 <= 17 THEN '13-17'
     WHEN (CAST(strftime(DATE '2026-03-15', '%Y%m%d') AS BIGINT) - CAST(strftime(birth_date, '%Y%m%d') AS BIGINT)) // 10000 <= 24 THEN '18-24'
     WHEN (CAST(strftime(DATE '2026-03-15', '%Y%m%d') AS BIGINT) - CAST(strftime(birth_date, '%Y%m%d') AS BIGINT)) // 10000 <= 34 THEN '25-34'
     WHEN (CAST(strftime(DATE '2026-03-15', '%Y%m%d') AS BIGINT) - CAST(strftime(birth_date, '%Y%m%d') AS BIGINT)) // 10000 <= 44 THEN '35-44'
     WHEN (CAST(strftime(DATE '2026-03-15', '%Y%m%d') AS BIGINT) - CAST(strftime(birth_date, '%Y%m%d') AS BIGINT)) // 10000 <= 54 THEN '45-54'
     WHEN (CAST(strftime(DATE '2026-03-15', '%Y%m%d') AS BIGINT) - CAST(strftime(birth_date, '%Y%m%d') AS BIGINT)) // 10000 <= 64 THEN '55-64'
     ELSE '65+' END AS age_band FROM client

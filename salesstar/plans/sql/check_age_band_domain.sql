SELECT CAST(id AS BIGINT) AS id, CAST(NULL AS VARCHAR) AS age_band FROM client WHERE false

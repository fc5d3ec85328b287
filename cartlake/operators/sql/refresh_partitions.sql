SELECT year, month, day, CAST(count(*) AS BIGINT) AS row_count FROM clean_tx GROUP BY 1, 2, 3

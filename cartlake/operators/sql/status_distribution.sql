SELECT status, CAST(count(*) AS BIGINT) AS count FROM clean_tx GROUP BY status

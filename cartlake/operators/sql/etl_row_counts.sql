SELECT CAST((SELECT count(*) FROM transactions) AS BIGINT) AS rows_read,
       CAST((SELECT count(*) FROM valid) AS BIGINT) AS rows_valid,
       CAST((SELECT count(DISTINCT transaction_id) FROM valid) AS BIGINT) AS rows_deduplicated,
       CAST((SELECT count(*) FROM clean_tx) AS BIGINT) AS rows_written,
       CAST((SELECT count(*) FROM transactions) - (SELECT count(*) FROM valid) AS BIGINT) AS rows_rejected,
       CAST((SELECT count(*) FROM valid) - (SELECT count(DISTINCT transaction_id) FROM valid) AS BIGINT)
         AS duplicates_removed

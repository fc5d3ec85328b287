WITH f AS (
  SELECT path, split_part(path, '/', 1) AS zone,
         CAST(floor((epoch(TIMESTAMP '2025-04-01 00:00:00') - epoch(modification_time)) / 86400) AS INTEGER) AS age_days
  FROM lake_files
)
SELECT path, zone, age_days,
       CASE zone
         WHEN 'raw' THEN CASE WHEN age_days >= 365 THEN 'expire' WHEN age_days >= 90 THEN 'archive'
                              WHEN age_days >= 30 THEN 'infrequent' ELSE 'keep' END
         WHEN 'processed' THEN CASE WHEN age_days >= 180 THEN 'archive'
                                    WHEN age_days >= 60 THEN 'infrequent' ELSE 'keep' END
         WHEN 'curated' THEN CASE WHEN age_days >= 90 THEN 'infrequent' ELSE 'keep' END
         WHEN 'query-results' THEN CASE WHEN age_days >= 7 THEN 'expire' ELSE 'keep' END
         ELSE 'keep' END AS action
FROM f

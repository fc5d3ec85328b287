SELECT path, split_part(path, '/', 1) AS zone,
       CASE WHEN split_part(path, '/', 1) IN ('raw', 'processed', 'curated') AND contains(path, '/')
            THEN split_part(path, '/', 2) END AS dataset,
       length AS size_bytes, timezone('UTC', modification_time) AS last_modified
FROM lake_files

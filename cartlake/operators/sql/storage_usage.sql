SELECT split_part(path, '/', 1) AS zone, CAST(count(*) AS BIGINT) AS files,
       CAST(coalesce(sum(length), 0) AS BIGINT) AS total_bytes
FROM lake_files
GROUP BY 1

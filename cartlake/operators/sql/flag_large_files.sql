SELECT path, length AS size_bytes, timezone('UTC', modification_time) AS last_modified,
       length > 1073741824 AS is_large
FROM landing_files

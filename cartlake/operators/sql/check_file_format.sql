WITH r AS (
  SELECT path,
         CASE WHEN contains(path, '/transactions/') THEN 'transactions'
              WHEN contains(path, '/products/') THEN 'products'
              WHEN contains(path, '/clickstream/') THEN 'clickstream'
              WHEN contains(path, '/reviews/') THEN 'reviews' END AS dataset
  FROM landing_files
)
SELECT path, dataset,
       CASE WHEN contains(path, '.') THEN split_part(path, '.', -1) END AS extension,
       CASE WHEN dataset IN ('transactions', 'reviews') THEN 'csv' ELSE 'json' END AS expected,
       coalesce(CASE WHEN contains(path, '.') THEN split_part(path, '.', -1) END
                = CASE WHEN dataset IN ('transactions', 'reviews') THEN 'csv' ELSE 'json' END, false)
         AS format_ok
FROM r WHERE dataset IS NOT NULL

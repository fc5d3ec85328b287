SELECT path,
       CASE WHEN contains(path, '/transactions/') THEN 'transactions'
            WHEN contains(path, '/products/') THEN 'products'
            WHEN contains(path, '/clickstream/') THEN 'clickstream'
            WHEN contains(path, '/reviews/') THEN 'reviews' END AS dataset
FROM landing_files

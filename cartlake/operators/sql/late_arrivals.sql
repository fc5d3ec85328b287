WITH r AS (
  SELECT TRY_CAST(regexp_extract(source_file, 'date=(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS landing_date,
         CAST(TRY_STRPTIME(transaction_date, '%Y-%m-%d %H:%M:%S') AS DATE) AS event_date
  FROM transactions
)
SELECT landing_date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE event_date IS NULL) AS BIGINT) AS unparsed_rows,
       CAST(count(*) FILTER (WHERE event_date < landing_date) AS BIGINT) AS late_rows,
       CAST(coalesce(max(date_diff('day', event_date, landing_date)) FILTER (WHERE event_date < landing_date), 0) AS INTEGER) AS max_days_late,
       CAST(count(DISTINCT event_date) AS BIGINT) AS partitions_touched
FROM r GROUP BY 1

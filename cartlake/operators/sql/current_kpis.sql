WITH s AS (
  SELECT CASE WHEN transaction_date >= TIMESTAMP '2025-03-25 00:00:00' THEN 'current' ELSE 'previous' END AS period,
         sum(total_amount) AS revenue, count(*) AS orders
  FROM clean_tx
  WHERE status = 'completed' AND transaction_date >= TIMESTAMP '2025-03-18 00:00:00'
    AND transaction_date < TIMESTAMP '2025-04-01 00:00:00'
  GROUP BY 1
), c AS (
  SELECT period, count(*) AS sessions, count(*) FILTER (WHERE bought) AS buying
  FROM (
    SELECT CASE WHEN ts >= TIMESTAMP '2025-03-25 00:00:00' THEN 'current' ELSE 'previous' END AS period,
           session_id, bool_or(event_type = 'purchase') AS bought
    FROM (SELECT timezone('UTC', "timestamp") AS ts, session_id, event_type FROM clickstream)
    WHERE ts >= TIMESTAMP '2025-03-18 00:00:00' AND ts < TIMESTAMP '2025-04-01 00:00:00'
    GROUP BY 1, 2)
  GROUP BY 1
), p AS (
  SELECT x.period, coalesce(s.revenue, 0) AS revenue, coalesce(s.orders, 0) AS orders,
         CAST(s.revenue AS DOUBLE) / nullif(s.orders, 0) AS aov,
         CAST(c.buying AS DOUBLE) * 100 / nullif(c.sessions, 0) AS conv
  FROM (VALUES ('current'), ('previous')) AS x(period)
  LEFT JOIN s USING (period) LEFT JOIN c USING (period)
), m AS (
  SELECT 'revenue' AS metric, max(CASE WHEN period = 'current' THEN CAST(revenue AS DOUBLE) END) AS cur,
         max(CASE WHEN period = 'previous' THEN CAST(revenue AS DOUBLE) END) AS prev FROM p
  UNION ALL SELECT 'orders', max(CASE WHEN period = 'current' THEN CAST(orders AS DOUBLE) END),
         max(CASE WHEN period = 'previous' THEN CAST(orders AS DOUBLE) END) FROM p
  UNION ALL SELECT 'avg_order_value', max(CASE WHEN period = 'current' THEN CAST(aov AS DOUBLE) END),
         max(CASE WHEN period = 'previous' THEN CAST(aov AS DOUBLE) END) FROM p
  UNION ALL SELECT 'conversion_rate', max(CASE WHEN period = 'current' THEN CAST(conv AS DOUBLE) END),
         max(CASE WHEN period = 'previous' THEN CAST(conv AS DOUBLE) END) FROM p
)
SELECT metric, cur AS current, prev AS previous,
       CASE WHEN prev <> 0 THEN round(100 * (cur - prev) / prev, 2) END AS change_pct
FROM m

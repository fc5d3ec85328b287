WITH e AS (
  SELECT customer_id, timezone('UTC', "timestamp") AS seen, min(session_id) AS session_id
  FROM clickstream WHERE customer_id IS NOT NULL GROUP BY 1, 2
), s AS (
  SELECT session_id, page, device, row_number() OVER (PARTITION BY session_id ORDER BY "timestamp", page, device) AS rn
  FROM clickstream
), o AS (
  SELECT t.transaction_id, t.customer_id, t.transaction_date, t.total_amount,
         CASE WHEN e.seen >= t.transaction_date - INTERVAL 7 DAY THEN e.session_id END AS session_id,
         CASE WHEN e.seen >= t.transaction_date - INTERVAL 7 DAY THEN e.seen END AS last_event_at
  FROM clean_tx t ASOF LEFT JOIN e ON t.customer_id = e.customer_id AND t.transaction_date >= e.seen
  WHERE t.status = 'completed' AND t.transaction_date IS NOT NULL
)
SELECT o.*, s.page AS entry_page, s.device FROM o LEFT JOIN s ON o.session_id = s.session_id AND s.rn = 1

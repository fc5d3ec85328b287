WITH c AS (SELECT session_id, event_type, page, timezone('UTC', "timestamp") AS ts FROM clickstream),
s AS (SELECT session_id, CAST(ts AS DATE) AS date, page, ts FROM c WHERE event_type = 'search'),
r AS (SELECT session_id, date, page AS search_page, ts FROM s
      UNION ALL SELECT session_id, date, NULL, ts FROM s),
m AS (SELECT r.date, r.search_page, r.session_id,
             coalesce(bool_or(e.event_type = 'product_view'), false) AS viewed,
             coalesce(bool_or(e.event_type = 'purchase'), false) AS bought
      FROM r LEFT JOIN c e ON e.session_id = r.session_id AND e.ts > r.ts
                          AND e.event_type IN ('product_view', 'purchase')
      GROUP BY ALL)
SELECT date, search_page, count(*) AS search_sessions, count(*) FILTER (viewed) AS viewing_sessions,
       count(*) FILTER (bought) AS buying_sessions, count(*) FILTER (viewed OR bought) AS converted_sessions,
       (20000 * count(*) FILTER (viewed OR bought) + count(*)) // (2 * count(*)) / 100.0 AS conversion_pct
FROM m GROUP BY ALL

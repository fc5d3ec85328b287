SELECT session_id, customer_id, event_type, page, timezone('UTC', "timestamp") AS "timestamp",
       device, browser, ip_address, user_agent,
       CAST(year(timezone('UTC', "timestamp")) AS INTEGER) AS year,
       CAST(month(timezone('UTC', "timestamp")) AS INTEGER) AS month,
       CAST(day(timezone('UTC', "timestamp")) AS INTEGER) AS day,
       CAST(hour(timezone('UTC', "timestamp")) AS INTEGER) AS hour
FROM (SELECT DISTINCT * FROM clickstream)

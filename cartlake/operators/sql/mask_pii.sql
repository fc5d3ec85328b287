SELECT session_id, sha256('retail' || customer_id) AS customer_id, event_type, page,
       timezone('UTC', "timestamp") AS "timestamp", device, browser,
       CASE WHEN regexp_matches(ip_address,
              '^(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])$')
            THEN regexp_replace(ip_address, '\.[0-9]+$', '.0') END AS ip_address,
       CAST(NULL AS VARCHAR) AS user_agent
FROM clickstream

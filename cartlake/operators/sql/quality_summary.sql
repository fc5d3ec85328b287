SELECT CAST(count(*) AS BIGINT) AS total_checks, CAST(count(*) FILTER (WHERE passed) AS BIGINT) AS passed_checks,
       CAST(count(*) FILTER (WHERE NOT passed) AS BIGINT) AS failed_checks,
       coalesce(count(*) FILTER (WHERE passed) / nullif(count(*), 0), 0.0) AS success_rate,
       count(*) FILTER (WHERE NOT passed) = 0 AS all_passed
FROM quality_suite_rows

WITH r AS (
    SELECT request_id, trigger, attempt, requested_at,
           CASE WHEN conf_month IS NOT NULL AND conf_month <> '' THEN conf_month
                ELSE strftime(CAST(interval_start AS DATE) - INTERVAL 2 MONTH, '%Y-%m') END AS month_text,
           dataset
    FROM run_requests
)
SELECT month_text, count(*) AS requests,
       count_if(COALESCE(regexp_full_match(month_text, '[0-9]{4}-(0[1-9]|1[0-2])'), false)
                AND dataset IN ('all', 'trips', 'zones', 'weather')) AS accepted,
       count_if(trigger = 'retry') AS retries, max(attempt) AS max_attempt, max(requested_at) AS last_requested_at
FROM r GROUP BY month_text

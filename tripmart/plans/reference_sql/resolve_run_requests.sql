WITH r AS (
    SELECT request_id,
           CASE WHEN conf_month IS NOT NULL AND conf_month <> '' THEN conf_month
                ELSE strftime(CAST(interval_start AS DATE) - INTERVAL 2 MONTH, '%Y-%m') END AS month_text,
           dataset
    FROM run_requests
), v AS (
    SELECT *, COALESCE(regexp_full_match(month_text, '[0-9]{4}-(0[1-9]|1[0-2])'), false) AS month_ok,
           COALESCE(dataset IN ('all', 'trips', 'zones', 'weather'), false) AS dataset_ok
    FROM r
)
SELECT request_id, month_text, month_ok, dataset_ok, month_ok AND dataset_ok AS accepted,
       CASE WHEN month_ok THEN CAST(strptime(month_text || '-01', '%Y-%m-%d') AS DATE) END AS first_day,
       CASE WHEN month_ok THEN last_day(CAST(strptime(month_text || '-01', '%Y-%m-%d') AS DATE)) END AS last_day
FROM v

WITH q AS (
    SELECT source_month, count(*) AS raw_rows, count_if(is_valid) AS valid_rows,
           CAST(round(CAST(100.0 * (count(*) - count_if(is_valid)) / count(*) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS rejected_pct
    FROM stg_trips GROUP BY source_month
), m AS (
    SELECT source_month, count(*) AS trips, sum(CAST(total_amount AS DECIMAL(38, 12))) AS revenue
    FROM fact GROUP BY source_month
), r AS (
    SELECT source_month, trips AS fact_trips, CAST(round(revenue, 0) AS DOUBLE) AS revenue,
           CASE WHEN lag(revenue) OVER (ORDER BY source_month) <> 0
                THEN CAST(round(CAST(100 * (CAST(revenue AS DOUBLE) / CAST(lag(revenue) OVER (ORDER BY source_month) AS DOUBLE) - 1) AS DECIMAL(38, 12)), 2) AS DOUBLE) END AS revenue_mom_pct
    FROM m
), w AS (
    SELECT strftime(weather_hour, '%Y-%m') AS month,
           CAST(round(CAST(avg(temperature_c) AS DECIMAL(38, 12)), 1) AS DOUBLE) AS avg_temp_c,
           CAST(round(sum(CAST(precipitation_mm AS DECIMAL(38, 12))), 0) AS DOUBLE) AS total_rain_mm
    FROM dim_weather GROUP BY ALL
)
SELECT q.source_month, q.raw_rows, q.valid_rows, q.rejected_pct, r.fact_trips, r.revenue, r.revenue_mom_pct,
       w.avg_temp_c, w.total_rain_mm
FROM q LEFT JOIN r ON q.source_month = r.source_month LEFT JOIN w ON w.month = q.source_month

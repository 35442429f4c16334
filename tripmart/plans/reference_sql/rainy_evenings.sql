WITH e AS (
    SELECT pickup_hour, count(*) AS trips FROM fact WHERE hour(pickup_datetime) IN (17, 18, 19) GROUP BY pickup_hour
)
SELECT CAST(e.pickup_hour AS DATE) AS day, d.is_weekend, count(*) AS rain_hours,
       CAST(round(CAST(avg(e.trips) AS DECIMAL(38, 12)), 0) AS DOUBLE) AS avg_trips
FROM e JOIN dim_weather w ON e.pickup_hour = w.weather_hour
       JOIN dim_date d ON CAST(e.pickup_hour AS DATE) = d.date_id
WHERE w.weather_category = 'Rain'
GROUP BY ALL

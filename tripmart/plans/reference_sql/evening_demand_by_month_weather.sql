WITH e AS (
    SELECT pickup_hour, count(*) AS trips FROM fact WHERE hour(pickup_datetime) IN (17, 18, 19) GROUP BY pickup_hour
)
SELECT strftime(w.weather_hour, '%Y-%m') AS month, w.weather_category, count(*) AS hours,
       CAST(round(CAST(avg(e.trips) AS DECIMAL(38, 12)), 0) AS DOUBLE) AS avg_trips_5_to_8pm
FROM e JOIN dim_weather w ON e.pickup_hour = w.weather_hour GROUP BY ALL

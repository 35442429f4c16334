WITH months AS (
    SELECT DISTINCT month FROM latest_payloads
), expected AS (
    SELECT CAST(h AS TIMESTAMP) AS weather_hour
    FROM months, generate_series(CAST(strptime(month || '-01', '%Y-%m-%d') AS TIMESTAMP),
                                 CAST(strptime(month || '-01', '%Y-%m-%d') AS TIMESTAMP) + INTERVAL 1 MONTH - INTERVAL 1 HOUR,
                                 INTERVAL 1 HOUR) AS g(h)
)
SELECT e.weather_hour,
       CASE WHEN s.weather_hour IS NULL THEN 'missing' ELSE 'all_null' END AS gap
FROM expected e LEFT JOIN stg_weather s ON e.weather_hour = s.weather_hour
WHERE s.weather_hour IS NULL
   OR (s.temperature_c IS NULL AND s.precipitation_mm IS NULL AND s.snowfall_cm IS NULL AND s.wind_speed_kmh IS NULL)

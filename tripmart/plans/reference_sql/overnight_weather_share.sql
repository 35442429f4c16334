SELECT weather_category, count(*) AS hours,
       CAST(round(CAST(100.0 * count_if(hour(weather_hour) < 6) / count(*) AS DECIMAL(38, 12)), 1) AS DOUBLE) AS pct_hours_midnight_to_6am
FROM dim_weather GROUP BY weather_category

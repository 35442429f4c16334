SELECT strftime(weather_hour, '%Y-%m') AS month,
       CAST(round(CAST(avg(temperature_c) AS DECIMAL(38, 12)), 1) AS DOUBLE) AS avg_temp_c,
       CAST(round(sum(CAST(precipitation_mm AS DECIMAL(38, 12))), 0) AS DOUBLE) AS total_rain_mm,
       CAST(round(sum(CAST(snowfall_cm AS DECIMAL(38, 12))), 0) AS DOUBLE) AS total_snow_cm
FROM dim_weather GROUP BY ALL

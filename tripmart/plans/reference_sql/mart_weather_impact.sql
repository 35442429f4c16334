SELECT w.weather_category, count(*) AS hours_observed,
       CAST(round(CAST(avg(h.trips) AS DECIMAL(38, 12)), 0) AS DOUBLE) AS avg_trips_per_hour,
       CAST(round(CAST(100 * avg(h.avg_tip_pct) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS avg_tip_pct,
       CAST(round(CAST(avg(h.avg_fare) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS avg_fare
FROM hourly h JOIN dim_weather w ON h.pickup_hour = w.weather_hour
GROUP BY w.weather_category

SELECT 'stage_zones' AS table_name, 'zone_id' AS column_name, CAST(zone_id AS VARCHAR) AS value, count(*) AS occurrences
FROM stg_zones WHERE zone_id IS NOT NULL GROUP BY zone_id HAVING count(*) > 1
UNION ALL
SELECT 'stage_weather_hours', 'weather_hour', strftime(weather_hour, '%Y-%m-%d %H:%M:%S'), count(*)
FROM stg_weather WHERE weather_hour IS NOT NULL GROUP BY weather_hour HAVING count(*) > 1
UNION ALL
SELECT 'build_fact_trips', 'trip_id', trip_id, count(*) FROM fact WHERE trip_id IS NOT NULL GROUP BY trip_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_zone', 'zone_id', CAST(zone_id AS VARCHAR), count(*)
FROM stg_zones WHERE zone_id IS NOT NULL GROUP BY zone_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_weather', 'weather_hour', strftime(weather_hour, '%Y-%m-%d %H:%M:%S'), count(*)
FROM dim_weather WHERE weather_hour IS NOT NULL GROUP BY weather_hour HAVING count(*) > 1
UNION ALL
SELECT 'dim_date', 'date_id', strftime(date_id, '%Y-%m-%d'), count(*) FROM dim_date GROUP BY date_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_payment', 'payment_type_id', CAST(payment_type_id AS VARCHAR), count(*) FROM dim_payment
GROUP BY payment_type_id HAVING count(*) > 1

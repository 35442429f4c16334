WITH impact AS (
    SELECT w.weather_category FROM hourly h JOIN dim_weather w ON h.pickup_hour = w.weather_hour
    GROUP BY w.weather_category
)
SELECT 'stage_trips' AS table_name, 'trip_id' AS column_name, count(*) FILTER (WHERE trip_id IS NULL) AS failures FROM stg_trips
UNION ALL SELECT 'stage_trips', 'pickup_datetime', count(*) FILTER (WHERE pickup_datetime IS NULL) FROM stg_trips
UNION ALL SELECT 'build_fact_trips', 'trip_id', count(*) FILTER (WHERE trip_id IS NULL) FROM fact
UNION ALL SELECT 'build_fact_trips', 'pickup_zone_id', count(*) FILTER (WHERE pickup_zone_id IS NULL) FROM fact
UNION ALL SELECT 'stage_zones', 'zone_id', count(*) FILTER (WHERE zone_id IS NULL) FROM stg_zones
UNION ALL SELECT 'stage_weather_hours', 'weather_hour', count(*) FILTER (WHERE weather_hour IS NULL) FROM stg_weather
UNION ALL SELECT 'dim_zone', 'zone_id', count(*) FILTER (WHERE zone_id IS NULL) FROM stg_zones
UNION ALL SELECT 'dim_date', 'date_id', count(*) FILTER (WHERE date_id IS NULL) FROM dim_date
UNION ALL SELECT 'dim_payment', 'payment_type_id', count(*) FILTER (WHERE payment_type_id IS NULL) FROM dim_payment
UNION ALL SELECT 'dim_weather', 'weather_hour', count(*) FILTER (WHERE weather_hour IS NULL) FROM dim_weather
UNION ALL SELECT 'mart_weather_impact', 'weather_category', count(*) FILTER (WHERE weather_category IS NULL) FROM impact

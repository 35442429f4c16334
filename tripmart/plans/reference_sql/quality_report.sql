WITH impact AS (
    SELECT w.weather_category FROM hourly h JOIN dim_weather w ON h.pickup_hour = w.weather_hour
    GROUP BY w.weather_category
), checks AS (
    SELECT 'stage_trips' AS table_name, 'not_null' AS check_name, 'trip_id' AS column_name, count(*) FILTER (WHERE trip_id IS NULL) AS failures FROM stg_trips
    UNION ALL SELECT 'stage_trips', 'not_null', 'pickup_datetime', count(*) FILTER (WHERE pickup_datetime IS NULL) FROM stg_trips
    UNION ALL SELECT 'build_fact_trips', 'not_null', 'trip_id', count(*) FILTER (WHERE trip_id IS NULL) FROM fact
    UNION ALL SELECT 'build_fact_trips', 'not_null', 'pickup_zone_id', count(*) FILTER (WHERE pickup_zone_id IS NULL) FROM fact
    UNION ALL SELECT 'stage_zones', 'not_null', 'zone_id', count(*) FILTER (WHERE zone_id IS NULL) FROM stg_zones
    UNION ALL SELECT 'stage_weather_hours', 'not_null', 'weather_hour', count(*) FILTER (WHERE weather_hour IS NULL) FROM stg_weather
    UNION ALL SELECT 'dim_zone', 'not_null', 'zone_id', count(*) FILTER (WHERE zone_id IS NULL) FROM stg_zones
    UNION ALL SELECT 'dim_date', 'not_null', 'date_id', count(*) FILTER (WHERE date_id IS NULL) FROM dim_date
    UNION ALL SELECT 'dim_payment', 'not_null', 'payment_type_id', count(*) FILTER (WHERE payment_type_id IS NULL) FROM dim_payment
    UNION ALL SELECT 'dim_weather', 'not_null', 'weather_hour', count(*) FILTER (WHERE weather_hour IS NULL) FROM dim_weather
    UNION ALL SELECT 'mart_weather_impact', 'not_null', 'weather_category', count(*) FILTER (WHERE weather_category IS NULL) FROM impact
    UNION ALL SELECT 'stage_zones', 'unique', 'zone_id', (SELECT count(*) FROM (SELECT zone_id FROM stg_zones WHERE zone_id IS NOT NULL GROUP BY zone_id HAVING count(*) > 1))
    UNION ALL SELECT 'stage_weather_hours', 'unique', 'weather_hour', (SELECT count(*) FROM (SELECT weather_hour FROM stg_weather WHERE weather_hour IS NOT NULL GROUP BY weather_hour HAVING count(*) > 1))
    UNION ALL SELECT 'build_fact_trips', 'unique', 'trip_id', (SELECT count(*) FROM (SELECT trip_id FROM fact WHERE trip_id IS NOT NULL GROUP BY trip_id HAVING count(*) > 1))
    UNION ALL SELECT 'dim_zone', 'unique', 'zone_id', (SELECT count(*) FROM (SELECT zone_id FROM stg_zones WHERE zone_id IS NOT NULL GROUP BY zone_id HAVING count(*) > 1))
    UNION ALL SELECT 'dim_weather', 'unique', 'weather_hour', (SELECT count(*) FROM (SELECT weather_hour FROM dim_weather WHERE weather_hour IS NOT NULL GROUP BY weather_hour HAVING count(*) > 1))
    UNION ALL SELECT 'dim_date', 'unique', 'date_id', (SELECT count(*) FROM (SELECT date_id FROM dim_date GROUP BY date_id HAVING count(*) > 1))
    UNION ALL SELECT 'dim_payment', 'unique', 'payment_type_id', (SELECT count(*) FROM (SELECT payment_type_id FROM dim_payment GROUP BY payment_type_id HAVING count(*) > 1))
    UNION ALL SELECT 'mart_weather_impact', 'unique', 'weather_category', (SELECT count(*) FROM (SELECT weather_category FROM impact WHERE weather_category IS NOT NULL GROUP BY weather_category HAVING count(*) > 1))
    UNION ALL SELECT 'stage_trips', 'accepted_values', 'payment_type_id', count(*) FILTER (WHERE payment_type_id IS NOT NULL AND payment_type_id NOT IN (0, 1, 2, 3, 4, 5, 6)) FROM stg_trips
    UNION ALL SELECT 'build_fact_trips', 'relationships', 'pickup_zone_id', count(*) FILTER (WHERE pickup_zone_id IS NOT NULL AND pickup_zone_id NOT IN (SELECT zone_id FROM stg_zones WHERE zone_id IS NOT NULL)) FROM fact
    UNION ALL SELECT 'build_fact_trips', 'relationships', 'dropoff_zone_id', count(*) FILTER (WHERE dropoff_zone_id IS NOT NULL AND dropoff_zone_id NOT IN (SELECT zone_id FROM stg_zones WHERE zone_id IS NOT NULL)) FROM fact
    UNION ALL SELECT 'build_fact_trips', 'relationships', 'payment_type_id', count(*) FILTER (WHERE payment_type_id IS NOT NULL AND payment_type_id NOT IN (SELECT payment_type_id FROM dim_payment)) FROM fact
    UNION ALL SELECT 'build_fact_trips', 'relationships', 'pickup_date', count(*) FILTER (WHERE pickup_date IS NOT NULL AND pickup_date NOT IN (SELECT date_id FROM dim_date)) FROM fact
    UNION ALL SELECT 'build_fact_trips', 'dropoff_after_pickup', NULL, count(*) FILTER (WHERE dropoff_datetime <= pickup_datetime) FROM fact
    UNION ALL SELECT 'build_fact_trips', 'positive_fares', NULL, count(*) FILTER (WHERE fare_amount <= 0 OR total_amount <= 0) FROM fact
    UNION ALL SELECT 'build_fact_trips', 'tip_outliers', NULL, count(*) FILTER (WHERE tip_pct > 2) FROM fact
)
SELECT table_name, check_name, column_name, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM checks

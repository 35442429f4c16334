SELECT trip_id, source_month, pickup_datetime, fare_amount, total_amount,
    concat_ws(',',
        CASE WHEN fare_amount > 0 THEN NULL ELSE 'fare' END,
        CASE WHEN total_amount > 0 THEN NULL ELSE 'total' END,
        CASE WHEN trip_distance BETWEEN 0.1 AND 200 THEN NULL ELSE 'distance' END,
        CASE WHEN trip_minutes BETWEEN 1 AND 360 THEN NULL ELSE 'duration' END,
        CASE WHEN tip_amount <= 2 * fare_amount THEN NULL ELSE 'tip' END,
        CASE WHEN strftime(pickup_datetime, '%Y-%m') = source_month THEN NULL ELSE 'month' END,
        CASE WHEN pickup_zone_id IS NULL THEN 'pickup_zone' END,
        CASE WHEN dropoff_zone_id IS NULL THEN 'dropoff_zone' END) AS broken_rules
FROM stg_trips WHERE NOT is_valid

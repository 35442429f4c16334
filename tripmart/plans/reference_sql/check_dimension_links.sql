SELECT 'pickup_zone_id' AS column_name, CAST(pickup_zone_id AS VARCHAR) AS value, count(*) AS rows
FROM fact WHERE pickup_zone_id IS NOT NULL AND pickup_zone_id NOT IN (SELECT zone_id FROM stg_zones WHERE zone_id IS NOT NULL)
GROUP BY pickup_zone_id
UNION ALL
SELECT 'dropoff_zone_id', CAST(dropoff_zone_id AS VARCHAR), count(*)
FROM fact WHERE dropoff_zone_id IS NOT NULL AND dropoff_zone_id NOT IN (SELECT zone_id FROM stg_zones WHERE zone_id IS NOT NULL)
GROUP BY dropoff_zone_id
UNION ALL
SELECT 'payment_type_id', CAST(payment_type_id AS VARCHAR), count(*)
FROM fact WHERE payment_type_id IS NOT NULL AND payment_type_id NOT IN (SELECT payment_type_id FROM dim_payment)
GROUP BY payment_type_id
UNION ALL
SELECT 'pickup_date', strftime(pickup_date, '%Y-%m-%d'), count(*)
FROM fact WHERE pickup_date IS NOT NULL AND pickup_date NOT IN (SELECT date_id FROM dim_date)
GROUP BY pickup_date

WITH p AS (
    SELECT pickup_zone_id, dropoff_zone_id, count(*) AS trips,
           CAST(round(CAST(avg(trip_minutes) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS avg_minutes,
           CAST(round(CAST(avg(trip_distance) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS avg_miles,
           CAST(round(CAST(avg(fare_amount) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS avg_fare
    FROM fact GROUP BY ALL ORDER BY trips DESC, pickup_zone_id, dropoff_zone_id LIMIT 20
)
SELECT p.pickup_zone_id, p.dropoff_zone_id, pz.zone_name AS pickup_zone_name, dz.zone_name AS dropoff_zone_name,
       p.trips, p.avg_minutes, p.avg_miles, p.avg_fare
FROM p LEFT JOIN stg_zones pz ON p.pickup_zone_id = pz.zone_id LEFT JOIN stg_zones dz ON p.dropoff_zone_id = dz.zone_id

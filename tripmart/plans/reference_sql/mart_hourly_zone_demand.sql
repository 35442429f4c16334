SELECT z.zone_id, z.borough, z.zone_name, CAST(hour(f.pickup_datetime) AS INTEGER) AS hour_of_day, d.is_weekend,
       count(*) AS trips,
       CAST(round(CAST(avg(f.fare_amount) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS avg_fare,
       CAST(round(CAST(avg(f.trip_distance) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS avg_distance_miles
FROM fact f JOIN stg_zones z ON f.pickup_zone_id = z.zone_id JOIN dim_date d ON f.pickup_date = d.date_id
GROUP BY ALL

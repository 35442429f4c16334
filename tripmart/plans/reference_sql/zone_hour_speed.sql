SELECT pickup_zone_id, CAST(hour(pickup_datetime) AS INTEGER) AS hour_of_day, count(*) AS trips,
       CAST(round(CAST(avg(avg_speed_mph) AS DECIMAL(38, 12)), 1) AS DOUBLE) AS avg_speed
FROM fact GROUP BY ALL

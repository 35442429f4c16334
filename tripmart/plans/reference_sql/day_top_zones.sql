SELECT pu_location_id, count(*) AS trips,
       CAST(round(CAST(avg(fare_amount) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS avg_fare
FROM raw_trips
WHERE pickup_datetime >= TIMESTAMP '2024-01-15 00:00:00' AND pickup_datetime < TIMESTAMP '2024-01-16 00:00:00'
GROUP BY pu_location_id ORDER BY trips DESC, pu_location_id ASC NULLS LAST LIMIT 10

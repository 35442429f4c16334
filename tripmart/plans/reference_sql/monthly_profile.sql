SELECT source_month, count(*) AS trips, count(DISTINCT pickup_date) AS days,
       CAST(round(CAST(count(*) / count(DISTINCT pickup_date) AS DECIMAL(38, 12)), 0) AS DOUBLE) AS trips_per_day,
       CAST(round(CAST(avg(fare_amount) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS avg_fare,
       CAST(round(CAST(avg(trip_distance) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS avg_miles,
       CAST(round(CAST(avg(trip_minutes) AS DECIMAL(38, 12)), 1) AS DOUBLE) AS avg_minutes,
       CAST(round(CAST(avg(passenger_count) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS avg_passengers
FROM fact GROUP BY source_month

SELECT count(*) AS zero_mile_trips, count_if(fare_amount > 0) AS with_positive_fare,
       CAST(round(CAST(avg(fare_amount) FILTER (WHERE fare_amount > 0) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS avg_fare_when_positive,
       CAST(round(CAST(avg(trip_minutes) AS DECIMAL(38, 12)), 1) AS DOUBLE) AS avg_minutes
FROM stg_trips WHERE trip_distance = 0

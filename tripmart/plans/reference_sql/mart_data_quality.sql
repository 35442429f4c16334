SELECT source_month, count(*) AS raw_rows, count_if(is_valid) AS valid_rows,
       count(*) - count_if(is_valid) AS rejected_rows,
       CAST(round(CAST(100.0 * (count(*) - count_if(is_valid)) / count(*) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS rejected_pct,
       count_if(fare_amount <= 0) AS non_positive_fare,
       count_if(trip_minutes NOT BETWEEN 1 AND 360) AS bad_duration,
       count_if(trip_distance NOT BETWEEN 0.1 AND 200) AS bad_distance
FROM stg_trips GROUP BY source_month

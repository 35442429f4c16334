SELECT source_month, count_if(trip_distance < 0) AS negative, count_if(trip_distance = 0) AS zero_miles,
       count_if(trip_distance > 0 AND trip_distance < 0.1) AS under_0_1_miles,
       count_if(trip_distance > 200) AS over_200_miles
FROM stg_trips GROUP BY source_month

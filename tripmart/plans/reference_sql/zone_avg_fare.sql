SELECT pu_location_id, avg(fare_amount) AS avg_fare FROM raw_trips GROUP BY pu_location_id

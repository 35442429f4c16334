SELECT trip_id FROM fact WHERE dropoff_datetime <= pickup_datetime

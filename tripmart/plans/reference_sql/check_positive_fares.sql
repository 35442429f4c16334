SELECT trip_id FROM fact WHERE fare_amount <= 0 OR total_amount <= 0

SELECT trip_id, pickup_zone_id, pickup_date, fare_amount, total_amount, tip_pct FROM fact

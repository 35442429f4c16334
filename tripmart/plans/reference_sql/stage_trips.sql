SELECT trip_id, vendor_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance,
       pickup_zone_id, dropoff_zone_id, payment_type_id, fare_amount, tip_amount, tolls_amount,
       total_amount, congestion_surcharge, airport_fee, trip_minutes, source_month, is_valid
FROM stg_trips

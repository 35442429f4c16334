WITH s AS (
    SELECT b.trip_id, b.source_month,
           COALESCE(b.fare_amount > 0 AND b.total_amount > 0 AND b.trip_distance BETWEEN 0.1 AND 200
                    AND b.trip_minutes BETWEEN 1 AND 360 AND b.tip_amount <= 2 * b.fare_amount
                    AND strftime(b.pickup_datetime, '%Y-%m') = b.source_month
                    AND b.pickup_zone_id IS NOT NULL AND b.dropoff_zone_id IS NOT NULL, false) AS is_valid
    FROM stg_trips_base b
), whole AS (
    SELECT source_month, count(*) AS n FROM (
        SELECT DISTINCT vendor_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, rate_code_id,
               store_and_fwd_flag, pu_location_id, do_location_id, payment_type, fare_amount, extra, mta_tax,
               tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee,
               source_month
        FROM raw_trips) GROUP BY source_month
), a AS (
    SELECT source_month, count(*) AS raw_rows, count(DISTINCT trip_id) AS distinct_trip_ids,
           count_if(is_valid) AS valid_rows, count(DISTINCT trip_id) FILTER (WHERE is_valid) AS valid_ids
    FROM s GROUP BY source_month
)
SELECT a.source_month, a.raw_rows, a.distinct_trip_ids, a.raw_rows - a.distinct_trip_ids AS repeated_rows,
       a.raw_rows - whole.n AS exact_repeat_rows, a.valid_rows, a.valid_rows - a.valid_ids AS valid_repeated_rows
FROM a JOIN whole ON a.source_month = whole.source_month

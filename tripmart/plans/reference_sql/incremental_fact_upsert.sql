WITH RECURSIVE landed AS (
    SELECT * FROM trip_records UNION ALL BY NAME SELECT * FROM trip_reloads
), conformed AS (
    SELECT
        TRY_CAST(VendorID AS INTEGER) AS vendor_id,
        tpep_pickup_datetime AS pickup_datetime,
        tpep_dropoff_datetime AS dropoff_datetime,
        TRY_CAST(round_even(CASE WHEN isnan(passenger_count) THEN NULL ELSE passenger_count END, 0) AS INTEGER) AS passenger_count,
        CASE WHEN isnan(trip_distance) THEN NULL ELSE trip_distance END AS trip_distance,
        TRY_CAST(PULocationID AS INTEGER) AS pickup_zone_id,
        TRY_CAST(DOLocationID AS INTEGER) AS dropoff_zone_id,
        COALESCE(TRY_CAST(payment_type AS INTEGER), 5) AS payment_type_id,
        CASE WHEN isnan(fare_amount) THEN NULL ELSE fare_amount END AS fare_amount,
        CASE WHEN isnan(tip_amount) THEN NULL ELSE tip_amount END AS tip_amount,
        CASE WHEN isnan(tolls_amount) THEN NULL ELSE tolls_amount END AS tolls_amount,
        CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END AS total_amount,
        CAST(round(CAST(date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 60000000.0 AS DECIMAL(38, 12)), 2) AS DOUBLE) AS trip_minutes,
        source_month, landed_at
    FROM landed
), staged_all AS (
    SELECT *,
        md5(concat_ws('|', CAST(vendor_id AS VARCHAR),
            strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S.%f'), strftime(dropoff_datetime, '%Y-%m-%d %H:%M:%S.%f'),
            CAST(pickup_zone_id AS VARCHAR), CAST(dropoff_zone_id AS VARCHAR),
            CAST(CAST(fare_amount AS DECIMAL(24, 6)) AS VARCHAR), CAST(CAST(total_amount AS DECIMAL(24, 6)) AS VARCHAR),
            CAST(CAST(trip_distance AS DECIMAL(24, 6)) AS VARCHAR))) AS trip_id,
        COALESCE(fare_amount > 0 AND total_amount > 0 AND trip_distance BETWEEN 0.1 AND 200
                 AND trip_minutes BETWEEN 1 AND 360 AND tip_amount <= 2 * fare_amount
                 AND strftime(pickup_datetime, '%Y-%m') = source_month
                 AND pickup_zone_id IS NOT NULL AND dropoff_zone_id IS NOT NULL, false) AS is_valid
    FROM conformed
), deliveries AS (
    SELECT row_number() OVER (ORDER BY landed_at, source_month) AS k, source_month, landed_at,
           bool_or(is_valid) AS has_valid
    FROM staged_all GROUP BY source_month, landed_at
), steps(k, source_month, landed_at, eligible, high) AS (
    SELECT k, source_month, landed_at, true,
           CASE WHEN has_valid THEN source_month END
    FROM deliveries WHERE k = 1
    UNION ALL
    SELECT d.k, d.source_month, d.landed_at,
           s.high IS NULL OR d.source_month >= s.high,
           CASE WHEN (s.high IS NULL OR d.source_month >= s.high) AND d.has_valid
                THEN greatest(COALESCE(s.high, d.source_month), d.source_month) ELSE s.high END
    FROM steps s JOIN deliveries d ON d.k = s.k + 1
), candidates AS (
    SELECT a.* FROM staged_all a
    JOIN steps s ON a.source_month = s.source_month AND a.landed_at = s.landed_at AND s.eligible
    WHERE a.is_valid
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY trip_id
        ORDER BY landed_at DESC, tip_amount ASC NULLS LAST, payment_type_id ASC NULLS LAST,
                 passenger_count ASC NULLS LAST, tolls_amount ASC NULLS LAST) AS rn
    FROM candidates
)
SELECT trip_id, pickup_datetime, dropoff_datetime, date_trunc('hour', pickup_datetime) AS pickup_hour,
       CAST(pickup_datetime AS DATE) AS pickup_date, pickup_zone_id, dropoff_zone_id, payment_type_id,
       passenger_count, trip_distance, trip_minutes, fare_amount, tip_amount, tolls_amount, total_amount,
       CASE WHEN payment_type_id = 1 AND fare_amount > 0
            THEN CAST(round(CAST(tip_amount / fare_amount AS DECIMAL(38, 12)), 4) AS DOUBLE) END AS tip_pct,
       CASE WHEN trip_minutes <> 0
            THEN CAST(round(CAST(trip_distance / (trip_minutes / 60.0) AS DECIMAL(38, 12)), 1) AS DOUBLE) END AS avg_speed_mph,
       source_month
FROM ranked WHERE rn = 1

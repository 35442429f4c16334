WITH landed AS (
    SELECT *, false AS is_reload FROM trip_records
    UNION ALL BY NAME SELECT *, true AS is_reload FROM trip_reloads
), deliveries AS (
    SELECT source_month, landed_at, bool_or(is_reload) AS is_reload FROM landed GROUP BY ALL
), pairs AS (
    SELECT * FROM (
        SELECT source_month, landed_at, is_reload,
               lag(landed_at) OVER (PARTITION BY source_month ORDER BY landed_at) AS previous
        FROM deliveries)
    WHERE is_reload AND previous IS NOT NULL
), staged AS (
    SELECT
        md5(concat_ws('|', CAST(TRY_CAST(VendorID AS INTEGER) AS VARCHAR),
            strftime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S.%f'),
            strftime(tpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S.%f'),
            CAST(PULocationID AS VARCHAR), CAST(DOLocationID AS VARCHAR),
            CAST(CAST(CASE WHEN isnan(fare_amount) THEN NULL ELSE fare_amount END AS DECIMAL(24, 6)) AS VARCHAR),
            CAST(CAST(CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END AS DECIMAL(24, 6)) AS VARCHAR),
            CAST(CAST(CASE WHEN isnan(trip_distance) THEN NULL ELSE trip_distance END AS DECIMAL(24, 6)) AS VARCHAR))) AS trip_id,
        TRY_CAST(VendorID AS INTEGER) AS vendor_id, tpep_pickup_datetime AS p, tpep_dropoff_datetime AS d,
        TRY_CAST(round_even(CASE WHEN isnan(passenger_count) THEN NULL ELSE passenger_count END, 0) AS INTEGER) AS pc,
        CASE WHEN isnan(trip_distance) THEN NULL ELSE trip_distance END AS dist,
        PULocationID AS pu, DOLocationID AS dz, COALESCE(TRY_CAST(payment_type AS INTEGER), 5) AS pay,
        CASE WHEN isnan(fare_amount) THEN NULL ELSE fare_amount END AS fare,
        CASE WHEN isnan(tip_amount) THEN NULL ELSE tip_amount END AS tip,
        CASE WHEN isnan(tolls_amount) THEN NULL ELSE tolls_amount END AS tolls,
        CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END AS total,
        COALESCE(CASE WHEN isnan(congestion_surcharge) THEN NULL ELSE congestion_surcharge END, 0) AS cong,
        COALESCE(CASE WHEN isnan(Airport_fee) THEN NULL ELSE Airport_fee END, 0) AS fee,
        source_month, landed_at
    FROM landed
), old_side AS (
    SELECT pr.source_month, pr.landed_at, s.* EXCLUDE (source_month, landed_at)
    FROM pairs pr JOIN staged s ON s.source_month = pr.source_month AND s.landed_at = pr.previous
), new_side AS (
    SELECT pr.source_month, pr.landed_at, s.* EXCLUDE (source_month, landed_at)
    FROM pairs pr JOIN staged s ON s.source_month = pr.source_month AND s.landed_at = pr.landed_at
), counts AS (
    SELECT pr.source_month, pr.landed_at,
           (SELECT count(*) FROM old_side o WHERE o.source_month = pr.source_month AND o.landed_at = pr.landed_at) AS previous_rows,
           (SELECT count(*) FROM new_side n WHERE n.source_month = pr.source_month AND n.landed_at = pr.landed_at) AS new_rows
    FROM pairs pr
), old_ids AS (SELECT DISTINCT source_month, landed_at, trip_id FROM old_side),
new_ids AS (SELECT DISTINCT source_month, landed_at, trip_id FROM new_side),
old_rows AS (SELECT DISTINCT * FROM old_side), new_rows_d AS (SELECT DISTINCT * FROM new_side),
differing AS (
    SELECT DISTINCT source_month, landed_at, trip_id FROM (
        (SELECT * FROM old_rows EXCEPT SELECT * FROM new_rows_d)
        UNION ALL
        (SELECT * FROM new_rows_d EXCEPT SELECT * FROM old_rows))
), per_pair AS (
    SELECT pr.source_month, pr.landed_at,
        (SELECT count(*) FROM old_ids o WHERE o.source_month = pr.source_month AND o.landed_at = pr.landed_at
            AND NOT EXISTS (SELECT 1 FROM new_ids n WHERE n.source_month = o.source_month AND n.landed_at = o.landed_at AND n.trip_id = o.trip_id)) AS ids_removed,
        (SELECT count(*) FROM new_ids n WHERE n.source_month = pr.source_month AND n.landed_at = pr.landed_at
            AND NOT EXISTS (SELECT 1 FROM old_ids o WHERE o.source_month = n.source_month AND o.landed_at = n.landed_at AND o.trip_id = n.trip_id)) AS ids_added,
        (SELECT count(*) FROM differing x WHERE x.source_month = pr.source_month AND x.landed_at = pr.landed_at
            AND EXISTS (SELECT 1 FROM old_ids o WHERE o.source_month = x.source_month AND o.landed_at = x.landed_at AND o.trip_id = x.trip_id)
            AND EXISTS (SELECT 1 FROM new_ids n WHERE n.source_month = x.source_month AND n.landed_at = x.landed_at AND n.trip_id = x.trip_id)) AS ids_changed
    FROM pairs pr
)
SELECT c.source_month, c.landed_at, c.previous_rows, c.new_rows, p.ids_removed, p.ids_added, p.ids_changed
FROM counts c JOIN per_pair p ON c.source_month = p.source_month AND c.landed_at = p.landed_at

raw_trips AS (
    SELECT
        TRY_CAST(VendorID AS INTEGER) AS vendor_id,
        tpep_pickup_datetime AS pickup_datetime,
        tpep_dropoff_datetime AS dropoff_datetime,
        TRY_CAST(round_even(CASE WHEN isnan(passenger_count) THEN NULL ELSE passenger_count END, 0) AS INTEGER) AS passenger_count,
        CASE WHEN isnan(trip_distance) THEN NULL ELSE trip_distance END AS trip_distance,
        TRY_CAST(round_even(CASE WHEN isnan(RatecodeID) THEN NULL ELSE RatecodeID END, 0) AS INTEGER) AS rate_code_id,
        store_and_fwd_flag,
        TRY_CAST(PULocationID AS INTEGER) AS pu_location_id,
        TRY_CAST(DOLocationID AS INTEGER) AS do_location_id,
        TRY_CAST(payment_type AS INTEGER) AS payment_type,
        CASE WHEN isnan(fare_amount) THEN NULL ELSE fare_amount END AS fare_amount,
        CASE WHEN isnan(extra) THEN NULL ELSE extra END AS extra,
        CASE WHEN isnan(mta_tax) THEN NULL ELSE mta_tax END AS mta_tax,
        CASE WHEN isnan(tip_amount) THEN NULL ELSE tip_amount END AS tip_amount,
        CASE WHEN isnan(tolls_amount) THEN NULL ELSE tolls_amount END AS tolls_amount,
        CASE WHEN isnan(improvement_surcharge) THEN NULL ELSE improvement_surcharge END AS improvement_surcharge,
        CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END AS total_amount,
        CASE WHEN isnan(congestion_surcharge) THEN NULL ELSE congestion_surcharge END AS congestion_surcharge,
        CASE WHEN isnan(Airport_fee) THEN NULL ELSE Airport_fee END AS airport_fee,
        source_month,
        landed_at
    FROM trip_records
),
stg_trips_base AS (
    SELECT
        md5(concat_ws('|',
            CAST(vendor_id AS VARCHAR),
            strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S.%f'),
            strftime(dropoff_datetime, '%Y-%m-%d %H:%M:%S.%f'),
            CAST(pu_location_id AS VARCHAR),
            CAST(do_location_id AS VARCHAR),
            CAST(CAST(fare_amount AS DECIMAL(24, 6)) AS VARCHAR),
            CAST(CAST(total_amount AS DECIMAL(24, 6)) AS VARCHAR),
            CAST(CAST(trip_distance AS DECIMAL(24, 6)) AS VARCHAR))) AS trip_id,
        vendor_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance,
        pu_location_id AS pickup_zone_id,
        do_location_id AS dropoff_zone_id,
        COALESCE(payment_type, 5) AS payment_type_id,
        fare_amount, tip_amount, tolls_amount, total_amount,
        COALESCE(congestion_surcharge, 0) AS congestion_surcharge,
        COALESCE(airport_fee, 0) AS airport_fee,
        CAST(round(CAST(date_diff('microsecond', pickup_datetime, dropoff_datetime) / 60000000.0 AS DECIMAL(38, 12)), 2) AS DOUBLE) AS trip_minutes,
        source_month
    FROM raw_trips
),
stg_trips AS (
    SELECT *,
        COALESCE(
            fare_amount > 0 AND total_amount > 0
            AND trip_distance BETWEEN 0.1 AND 200
            AND trip_minutes BETWEEN 1 AND 360
            AND tip_amount <= 2 * fare_amount
            AND strftime(pickup_datetime, '%Y-%m') = source_month
            AND pickup_zone_id IS NOT NULL AND dropoff_zone_id IS NOT NULL,
            false) AS is_valid
    FROM stg_trips_base
),
fact_ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY trip_id
        ORDER BY tip_amount ASC NULLS LAST, payment_type_id ASC NULLS LAST,
                 passenger_count ASC NULLS LAST, tolls_amount ASC NULLS LAST) AS rn
    FROM stg_trips WHERE is_valid
),
fact AS (
    SELECT
        trip_id, pickup_datetime, dropoff_datetime,
        date_trunc('hour', pickup_datetime) AS pickup_hour,
        CAST(pickup_datetime AS DATE) AS pickup_date,
        pickup_zone_id, dropoff_zone_id, payment_type_id, passenger_count,
        trip_distance, trip_minutes, fare_amount, tip_amount, tolls_amount, total_amount,
        CASE WHEN payment_type_id = 1 AND fare_amount > 0
             THEN CAST(round(CAST(tip_amount / fare_amount AS DECIMAL(38, 12)), 4) AS DOUBLE) END AS tip_pct,
        CASE WHEN trip_minutes <> 0
             THEN CAST(round(CAST(trip_distance / (trip_minutes / 60.0) AS DECIMAL(38, 12)), 1) AS DOUBLE) END AS avg_speed_mph,
        source_month
    FROM fact_ranked WHERE rn = 1
),
raw_zones AS (
    SELECT
        TRY_CAST(LocationID AS INTEGER) AS location_id,
        CASE WHEN Borough IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE Borough END AS borough,
        CASE WHEN Zone IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE Zone END AS zone,
        CASE WHEN service_zone IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE service_zone END AS service_zone
    FROM zone_lookup
    WHERE (SELECT count(*) = count(DISTINCT TRY_CAST(LocationID AS INTEGER)) FROM zone_lookup)
),
stg_zones AS (
    SELECT location_id AS zone_id,
           COALESCE(borough, 'Unknown') AS borough,
           COALESCE(zone, 'Unknown') AS zone_name,
           COALESCE(service_zone, 'Unknown') AS service_zone
    FROM raw_zones
),
payloads AS (
    SELECT DISTINCT ON (month, fetched_at) month, fetched_at, hourly
    FROM weather_payloads
),
payload_lengths AS (
    SELECT month, fetched_at, hourly,
        CAST(len(hourly.time) AS INTEGER) AS n_time,
        CAST(len(hourly.temperature_2m) AS INTEGER) AS n_temperature,
        CAST(len(hourly.precipitation) AS INTEGER) AS n_precipitation,
        CAST(len(hourly.snowfall) AS INTEGER) AS n_snowfall,
        CAST(len(hourly.wind_speed_10m) AS INTEGER) AS n_wind
    FROM payloads
),
payload_checked AS (
    SELECT *, COALESCE(hourly IS NOT NULL
        AND n_time IS NOT NULL AND n_temperature IS NOT NULL AND n_precipitation IS NOT NULL
        AND n_snowfall IS NOT NULL AND n_wind IS NOT NULL
        AND n_temperature = n_time AND n_precipitation = n_time AND n_snowfall = n_time AND n_wind = n_time,
        false) AS accepted
    FROM payload_lengths
),
latest_payloads AS (
    SELECT p.* FROM payload_checked p
    WHERE p.accepted AND p.fetched_at = (
        SELECT max(q.fetched_at) FROM payload_checked q WHERE q.accepted AND q.month = p.month)
),
raw_weather AS (
    SELECT
        strptime(t, '%Y-%m-%dT%H:%M') AS obs_time,
        temp AS temperature_c, precip AS precipitation_mm, snow AS snowfall_cm, wind AS wind_speed_kmh,
        month AS source_month, fetched_at AS loaded_at
    FROM (
        SELECT month, fetched_at,
            unnest(hourly.time) AS t,
            unnest(hourly.temperature_2m) AS temp,
            unnest(hourly.precipitation) AS precip,
            unnest(hourly.snowfall) AS snow,
            unnest(hourly.wind_speed_10m) AS wind
        FROM latest_payloads)
),
stg_weather AS (
    SELECT obs_time AS weather_hour, temperature_c, precipitation_mm, snowfall_cm, wind_speed_kmh
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY obs_time
            ORDER BY loaded_at DESC, temperature_c ASC NULLS LAST, precipitation_mm ASC NULLS LAST,
                     snowfall_cm ASC NULLS LAST, wind_speed_kmh ASC NULLS LAST) AS rn
        FROM raw_weather)
    WHERE rn = 1
),
dim_weather AS (
    SELECT *,
        CASE WHEN snowfall_cm > 0 THEN 'Snow'
             WHEN precipitation_mm >= 0.1 THEN 'Rain'
             WHEN temperature_c >= 30 THEN 'Hot (30C+)'
             WHEN temperature_c <= 0 THEN 'Freezing (0C-)'
             ELSE 'Mild / dry' END AS weather_category
    FROM stg_weather
),
dim_date AS (
    SELECT CAST(d AS DATE) AS date_id, isodow(d) IN (6, 7) AS is_weekend
    FROM generate_series(DATE '2019-01-01', DATE '2027-12-31', INTERVAL 1 DAY) AS g(d)
),
dim_payment AS (
    SELECT * FROM (VALUES (0, 'Flex fare'), (1, 'Credit card'), (2, 'Cash'), (3, 'No charge'),
                          (4, 'Dispute'), (5, 'Unknown'), (6, 'Voided trip')) AS t(payment_type_id, payment_type_name)
),
hourly AS (
    SELECT pickup_hour, count(*) AS trips, avg(tip_pct) AS avg_tip_pct, avg(fare_amount) AS avg_fare
    FROM fact GROUP BY pickup_hour
),
daily_zone_kpis AS (
    SELECT pickup_date, pickup_zone_id, count(*) AS trips, sum(total_amount) AS revenue, avg(tip_pct) AS avg_tip_pct
    FROM fact GROUP BY pickup_date, pickup_zone_id
),

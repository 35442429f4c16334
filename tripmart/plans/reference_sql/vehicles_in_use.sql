WITH hours AS (
    SELECT DISTINCT h AS hour_start
    FROM fact, unnest(generate_series(pickup_hour, dropoff_datetime - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS g(h)
), steps AS (
    SELECT pickup_datetime AS moment, 1 AS change FROM fact
    UNION ALL SELECT dropoff_datetime, -1 FROM fact
    UNION ALL SELECT hour_start, 0 FROM hours
), level AS (
    SELECT moment, sum(sum(change)) OVER (ORDER BY moment) AS trips FROM steps GROUP BY moment
), peaks AS (
    SELECT h.hour_start, l.moment, l.trips, row_number() OVER (PARTITION BY h.hour_start ORDER BY l.trips DESC, l.moment) AS rn
    FROM hours h JOIN level l ON date_trunc('hour', l.moment) = h.hour_start
), carried AS (
    SELECT h.hour_start, sum(date_diff('microsecond', greatest(f.pickup_datetime, h.hour_start), least(f.dropoff_datetime, h.hour_start + INTERVAL 1 HOUR))) / 3600000000.0 AS trip_hours
    FROM hours h JOIN fact f ON f.pickup_datetime < h.hour_start + INTERVAL 1 HOUR AND f.dropoff_datetime > h.hour_start
    GROUP BY h.hour_start
)
SELECT p.hour_start, CAST(p.trips AS BIGINT) AS peak_trips, p.moment AS peak_at, c.trip_hours
FROM peaks p JOIN carried c ON p.hour_start = c.hour_start WHERE p.rn = 1

WITH r AS (
    SELECT d.is_weekend, CAST(hour(f.pickup_datetime) AS INTEGER) AS hr,
           count(*) / count(DISTINCT f.pickup_date) AS rate
    FROM fact f JOIN dim_date d ON f.pickup_date = d.date_id GROUP BY ALL
), n AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY is_weekend ORDER BY rate DESC, hr ASC) AS INTEGER) AS rn FROM r
)
SELECT is_weekend, hr, CAST(round(CAST(rate AS DECIMAL(38, 12)), 0) AS DOUBLE) AS avg_trips_per_day, rn
FROM n WHERE rn <= 2

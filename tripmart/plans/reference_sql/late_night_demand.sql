SELECT CAST(hour(f.pickup_datetime) AS INTEGER) AS hr, d.is_weekend,
       CAST(round(CAST(count(*) / count(DISTINCT f.pickup_date) AS DECIMAL(38, 12)), 0) AS DOUBLE) AS avg_trips_per_day
FROM fact f JOIN dim_date d ON f.pickup_date = d.date_id
WHERE hour(f.pickup_datetime) IN (0, 1, 2, 3)
GROUP BY ALL

SELECT f.source_month, d.is_weekend,
       CAST(round(CAST(count(*) / count(DISTINCT f.pickup_date) AS DECIMAL(38, 12)), 0) AS DOUBLE) AS trips_per_day
FROM fact f JOIN dim_date d ON f.pickup_date = d.date_id GROUP BY ALL

WITH r AS (
    SELECT CAST(hour(f.pickup_datetime) AS INTEGER) AS hour_of_day, d.is_weekend,
           count(*) / count(DISTINCT f.pickup_date) AS rate
    FROM fact f JOIN dim_date d ON f.pickup_date = d.date_id GROUP BY ALL
)
SELECT hour_of_day, max(CASE WHEN NOT is_weekend THEN rate END) AS "Weekday",
       max(CASE WHEN is_weekend THEN rate END) AS "Weekend"
FROM r GROUP BY hour_of_day

SELECT source_month, strftime(pickup_datetime, '%Y-%m') AS pickup_month, count(*) AS rows,
       min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup
FROM raw_trips
WHERE pickup_datetime IS NULL OR strftime(pickup_datetime, '%Y-%m') <> source_month
GROUP BY ALL

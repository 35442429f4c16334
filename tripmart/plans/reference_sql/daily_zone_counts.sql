SELECT pickup_date, pickup_zone_id, count(*) AS trips FROM fact
WHERE pickup_date = DATE '2024-01-15' GROUP BY ALL

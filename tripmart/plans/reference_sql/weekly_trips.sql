SELECT CAST(date_trunc('week', pickup_date) AS DATE) AS week_start, count(*) AS trips
FROM fact WHERE pickup_date BETWEEN DATE '2024-02-01' AND DATE '2024-03-31'
GROUP BY ALL

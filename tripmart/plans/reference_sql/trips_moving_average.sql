WITH d AS (SELECT pickup_date, sum(trips) AS trips FROM daily_zone_kpis GROUP BY pickup_date)
SELECT pickup_date, CAST(trips AS BIGINT) AS trips,
       CAST(round(CAST(avg(trips) OVER (ORDER BY pickup_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS DECIMAL(38, 12)), 0) AS DOUBLE) AS trips_7d_avg
FROM d

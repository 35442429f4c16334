WITH m AS (
    SELECT source_month, count(*) AS trips, sum(CAST(total_amount AS DECIMAL(38, 12))) AS revenue,
           avg(fare_amount) AS avg_fare
    FROM fact GROUP BY source_month
), w AS (
    SELECT *, lag(revenue) OVER (ORDER BY source_month) AS prev,
           avg(revenue) OVER (ORDER BY source_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS r3
    FROM m
)
SELECT source_month, trips, CAST(round(revenue, 0) AS DOUBLE) AS revenue,
       CAST(round(CAST(avg_fare AS DECIMAL(38, 12)), 2) AS DOUBLE) AS avg_fare,
       CASE WHEN prev <> 0 THEN CAST(round(CAST(100 * (CAST(revenue AS DOUBLE) / CAST(prev AS DOUBLE) - 1) AS DECIMAL(38, 12)), 2) AS DOUBLE) END AS revenue_mom_pct,
       CAST(round(r3, 0) AS DOUBLE) AS revenue_3m_avg
FROM w

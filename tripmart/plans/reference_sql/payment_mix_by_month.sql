WITH m AS (
    SELECT source_month, payment_type_id, count(*) AS trips, sum(total_amount) AS revenue, avg(tip_pct) AS avg_tip_pct
    FROM fact GROUP BY ALL
)
SELECT m.source_month, m.payment_type_id, p.payment_type_name, m.trips,
       m.trips / sum(m.trips) OVER (PARTITION BY m.source_month) AS trip_share, m.revenue, m.avg_tip_pct
FROM m LEFT JOIN dim_payment p ON m.payment_type_id = p.payment_type_id

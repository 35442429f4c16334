SELECT CAST(hour(f.pickup_datetime) AS INTEGER) AS hour_of_day, d.is_weekend, count(*) AS trips,
       count_if(f.tip_pct IS NOT NULL) AS card_trips,
       CAST(round(CAST(avg(f.tip_pct) AS DECIMAL(38, 12)), 4) AS DOUBLE) AS avg_tip_pct,
       CASE WHEN count_if(f.tip_pct IS NOT NULL) > 0 THEN
            CAST(round(CAST(count_if(f.tip_pct IS NOT NULL AND f.tip_amount > 0) / count_if(f.tip_pct IS NOT NULL) AS DECIMAL(38, 12)), 4) AS DOUBLE) END AS tipped_share
FROM fact f JOIN dim_date d ON f.pickup_date = d.date_id
GROUP BY ALL

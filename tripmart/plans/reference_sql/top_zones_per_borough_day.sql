WITH r AS (
    SELECT k.pickup_date, z.borough, z.zone_name, k.trips,
           CAST(rank() OVER (PARTITION BY k.pickup_date, z.borough ORDER BY k.trips DESC) AS INTEGER) AS rnk
    FROM daily_zone_kpis k JOIN stg_zones z ON k.pickup_zone_id = z.zone_id
)
SELECT * FROM r WHERE rnk <= 3

WITH m AS (
    SELECT z.borough, z.zone_name, count(*) AS trips
    FROM fact f JOIN stg_zones z ON f.pickup_zone_id = z.zone_id JOIN dim_date d ON f.pickup_date = d.date_id
    GROUP BY ALL
)
SELECT borough, zone_name, CAST(trips AS BIGINT) AS trips FROM m ORDER BY trips DESC, borough, zone_name LIMIT 5

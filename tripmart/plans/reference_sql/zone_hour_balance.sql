SELECT zone_id, CAST(hour_of_day AS INTEGER) AS hour_of_day, CAST(sum(p) AS BIGINT) AS pickups, CAST(sum(d) AS BIGINT) AS dropoffs, CAST(sum(d) - sum(p) AS BIGINT) AS net
FROM (
    SELECT pickup_zone_id AS zone_id, hour(pickup_datetime) AS hour_of_day, 1 AS p, 0 AS d FROM fact
    UNION ALL
    SELECT dropoff_zone_id, hour(dropoff_datetime), 0, 1 FROM fact)
GROUP BY ALL

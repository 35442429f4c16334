SELECT pickup_hour, pickup_zone_id, count(*) AS trips FROM fact GROUP BY ALL

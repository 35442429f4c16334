SELECT * FROM raw_zones
WHERE (SELECT count(*) FILTER (WHERE location_id IS NULL) = 0
              AND count(location_id) = count(DISTINCT location_id) FROM raw_zones)

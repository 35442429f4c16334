SELECT pu_location_id, count(*) AS trips FROM raw_trips WHERE source_month = '2024-01'
GROUP BY pu_location_id ORDER BY trips DESC, pu_location_id ASC NULLS LAST LIMIT 10

SELECT trip_id FROM fact WHERE tip_pct > 2

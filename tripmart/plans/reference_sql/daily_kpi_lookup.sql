SELECT * FROM daily_zone_kpis WHERE pickup_date = DATE '2024-01-15'

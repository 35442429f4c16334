SELECT * FROM daily_zone_kpis

SELECT h.pickup_hour, h.trips, h.avg_tip_pct, h.avg_fare, w.weather_category
FROM hourly h LEFT JOIN dim_weather w ON h.pickup_hour = w.weather_hour

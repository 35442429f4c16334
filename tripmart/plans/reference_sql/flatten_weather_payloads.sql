SELECT obs_time, temperature_c, precipitation_mm, snowfall_cm, wind_speed_kmh, source_month, loaded_at
FROM raw_weather

SELECT month, fetched_at, n_time, n_temperature, n_precipitation, n_snowfall, n_wind
FROM payload_checked WHERE NOT accepted

SELECT * FROM dim_weather

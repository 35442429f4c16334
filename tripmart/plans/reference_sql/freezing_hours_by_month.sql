SELECT strftime(weather_hour, '%Y-%m') AS month, count_if(weather_category = 'Freezing (0C-)') AS freezing_hours,
       count(*) AS hours
FROM dim_weather GROUP BY ALL

SELECT count(*) AS trips, sum(total_amount) AS revenue, avg(fare_amount) AS fare FROM fact

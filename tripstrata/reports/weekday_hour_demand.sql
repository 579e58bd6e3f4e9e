-- uses: silver_trips
SELECT trip_type, strftime(pickup_datetime, '%a') AS weekday, hour(pickup_datetime)::INTEGER AS hour,
       count(*) AS trip_count, count(*) / sum(count(*)) OVER (PARTITION BY trip_type) AS share,
       sum(fare_amount) AS revenue
FROM silver_trips
GROUP BY 1, 2, 3

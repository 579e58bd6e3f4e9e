-- uses: silver_trips, dim_location_scd1
SELECT grouping(pickup_month, borough, trip_type)::INTEGER AS level, pickup_month, borough, trip_type,
       count(*) AS trip_count, sum(fare_amount) AS revenue
FROM (SELECT *, strftime(pickup_datetime, '%Y-%m') AS pickup_month FROM silver_trips)
LEFT JOIN dim_location_scd1 ON location_id = pickup_location_id::VARCHAR
GROUP BY CUBE (pickup_month, borough, trip_type)
HAVING count(*) > 0

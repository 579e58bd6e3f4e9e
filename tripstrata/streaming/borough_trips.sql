-- uses: silver_trips, dim_location_scd1
SELECT borough, count(*) AS trip_count
FROM silver_trips JOIN dim_location_scd1 ON location_id = pickup_location_id::VARCHAR
GROUP BY borough

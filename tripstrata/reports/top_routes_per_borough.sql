-- uses: silver_trips, dim_location_scd1
SELECT pickup_month, borough, (row_number() OVER (
           PARTITION BY pickup_month, borough
           ORDER BY trip_count DESC, pickup_location_id, dropoff_location_id
       ))::INTEGER AS "position", pickup_location_id, dropoff_location_id, trip_count
FROM (
    SELECT strftime(pickup_datetime, '%Y-%m') AS pickup_month, borough, pickup_location_id,
           dropoff_location_id, count(*) AS trip_count
    FROM silver_trips JOIN dim_location_scd1 ON location_id = pickup_location_id::VARCHAR
    WHERE borough IS NOT NULL AND dropoff_location_id IS NOT NULL
    GROUP BY ALL
)
QUALIFY "position" <= 3

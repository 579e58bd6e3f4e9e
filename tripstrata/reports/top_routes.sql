-- uses: silver_trips, dim_location_scd1
SELECT (row_number() OVER (ORDER BY count(*) DESC, p.zone NULLS LAST, d.zone NULLS LAST))::INTEGER
           AS "position",
       p.zone AS pickup_zone, d.zone AS dropoff_zone, count(*) AS trip_count
FROM silver_trips
JOIN dim_location_scd1 p ON p.location_id = pickup_location_id::VARCHAR
JOIN dim_location_scd1 d ON d.location_id = dropoff_location_id::VARCHAR
GROUP BY p.zone, d.zone
QUALIFY "position" <= 10

-- uses: silver_trips, dim_location_scd1
SELECT location_id, direction, pickup_datetime::DATE AS pickup_date, count(*) AS trip_count,
       count(*) FILTER (ratecode_id IN (2, 3)) AS airport_rate_trips, avg(fare_amount) AS avg_fare
FROM (
    SELECT *, 'from' AS direction, pickup_location_id AS location_id FROM silver_trips
    UNION ALL
    SELECT *, 'to', dropoff_location_id FROM silver_trips
)
WHERE location_id::VARCHAR IN (SELECT location_id FROM dim_location_scd1 WHERE service_zone = 'Airports')
GROUP BY ALL

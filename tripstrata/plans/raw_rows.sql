-- The raw rows of all feeds under common names.
SELECT 'yellow' AS trip_type, vendorid, tpep_pickup_datetime AS pickup_datetime,
       tpep_dropoff_datetime AS dropoff_datetime, pulocationid, dolocationid, passenger_count,
       trip_distance, fare_amount, total_amount, ratecodeid, source_file, landed_at
FROM yellow_trips
UNION ALL
SELECT 'green', vendorid, lpep_pickup_datetime, lpep_dropoff_datetime, pulocationid, dolocationid,
       passenger_count, trip_distance, fare_amount, total_amount, ratecodeid, source_file, landed_at
FROM green_trips
UNION ALL
SELECT 'fhv', NULL, pickup_datetime, dropoff_datetime, pulocationid, dolocationid,
       NULL, NULL, NULL, NULL, NULL, source_file, landed_at
FROM fhv_trips

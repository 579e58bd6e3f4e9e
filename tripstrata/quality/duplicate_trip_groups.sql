-- uses: valid_rows
SELECT vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, count(*) AS row_count,
       count(DISTINCT source_file) AS file_count, count(DISTINCT trip_type) AS feed_count,
       count(DISTINCT row(dropoff_location_id, passenger_count, ratecode_id, trip_distance,
                          fare_amount, total_amount)) AS variant_count,
       min(ingestion_timestamp) AS first_landed_at, max(ingestion_timestamp) AS last_landed_at
FROM valid_rows
GROUP BY 1, 2, 3, 4
HAVING count(*) > 1

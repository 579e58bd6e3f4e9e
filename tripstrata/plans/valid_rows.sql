-- uses: raw_rows
SELECT TRY_CAST(vendorid AS INTEGER) AS vendor_id, pickup_datetime, dropoff_datetime,
       TRY_CAST(pulocationid AS INTEGER) AS pickup_location_id,
       TRY_CAST(dolocationid AS INTEGER) AS dropoff_location_id,
       TRY_CAST(trunc(passenger_count) AS INTEGER) AS passenger_count,
       trip_distance, fare_amount, total_amount, landed_at AS ingestion_timestamp,
       TRY_CAST(trunc(ratecodeid) AS INTEGER) AS ratecode_id, trip_type, source_file
FROM raw_rows
WHERE CASE WHEN trip_type = 'fhv' THEN dropoff_datetime > pickup_datetime
           ELSE fare_amount >= 0 AND trip_distance >= 0 AND dropoff_datetime >= pickup_datetime END

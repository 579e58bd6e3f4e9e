-- uses: metered_reports
-- arg_max skips rows whose value is null.
SELECT vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id,
       arg_max(dropoff_location_id, copy_no) AS dropoff_location_id,
       arg_max(passenger_count, copy_no) AS passenger_count,
       arg_max(trip_distance, copy_no) AS trip_distance,
       arg_max(fare_amount, copy_no) AS fare_amount,
       arg_max(total_amount, copy_no) AS total_amount,
       max(ingestion_timestamp) AS ingestion_timestamp,
       arg_max(ratecode_id, copy_no) AS ratecode_id,
       arg_max(trip_type, copy_no) AS trip_type
FROM metered_reports
GROUP BY vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id

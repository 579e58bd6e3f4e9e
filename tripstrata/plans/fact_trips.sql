-- uses: silver_trips
SELECT vendor_id, strftime(pickup_datetime, '%Y%m%d')::INTEGER AS date_key, pickup_location_id,
       dropoff_location_id, ratecode_id, fare_amount, trip_distance, total_amount, passenger_count
FROM silver_trips

-- uses: silver_trips, dim_vendor, dim_ratecode, dim_location_scd1
SELECT vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
       ratecode_id, fare_amount, vendor_name, strftime(pickup_datetime, '%a') AS weekday,
       rate_description, p.borough AS pickup_borough, p.zone AS pickup_zone,
       d.borough AS dropoff_borough, d.zone AS dropoff_zone
FROM silver_trips
LEFT JOIN dim_vendor USING (vendor_id)
LEFT JOIN dim_ratecode USING (ratecode_id)
LEFT JOIN dim_location_scd1 p ON p.location_id = pickup_location_id::VARCHAR
LEFT JOIN dim_location_scd1 d ON d.location_id = dropoff_location_id::VARCHAR

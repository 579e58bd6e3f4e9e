-- uses: silver_trips, dim_location_scd2
SELECT vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
       p.borough AS pickup_borough, p.zone AS pickup_zone,
       d.borough AS dropoff_borough, d.zone AS dropoff_zone
FROM silver_trips
LEFT JOIN dim_location_scd2 p ON p.location_id = pickup_location_id::VARCHAR
    AND pickup_datetime >= p.__start_at AND pickup_datetime < coalesce(p.__end_at, 'infinity')
LEFT JOIN dim_location_scd2 d ON d.location_id = dropoff_location_id::VARCHAR
    AND dropoff_datetime >= d.__start_at AND dropoff_datetime < coalesce(d.__end_at, 'infinity')

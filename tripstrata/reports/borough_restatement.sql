-- uses: silver_trips, dim_location_scd1, dim_location_scd2
SELECT strftime(pickup_datetime, '%Y-%m') AS pickup_month, held.borough AS borough_then,
       latest.borough AS borough_now, count(*) AS trip_count, sum(fare_amount) AS revenue
FROM silver_trips
JOIN dim_location_scd2 held ON held.location_id = pickup_location_id::VARCHAR
    AND pickup_datetime >= __start_at AND pickup_datetime < coalesce(__end_at, 'infinity')
JOIN dim_location_scd1 latest ON latest.location_id = held.location_id
GROUP BY ALL

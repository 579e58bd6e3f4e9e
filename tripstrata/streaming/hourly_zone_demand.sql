-- uses: silver_trips
SELECT pickup_location_id, date_trunc('hour', pickup_datetime) AS hour_start, count(*) AS trip_count
FROM silver_trips
WHERE pickup_location_id IS NOT NULL
GROUP BY ALL

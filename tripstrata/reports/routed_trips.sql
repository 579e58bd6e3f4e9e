-- uses: silver_trips
-- Trips with both zone ids, and their minutes.
SELECT *, (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 60000000 AS minutes
FROM silver_trips
WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL

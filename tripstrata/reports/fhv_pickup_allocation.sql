-- uses: silver_trips
WITH known AS (
    SELECT pickup_location_id, dropoff_location_id AS destination
    FROM silver_trips
    WHERE trip_type = 'fhv' AND pickup_location_id IS NOT NULL
), unplaced AS (
    SELECT CASE WHEN dropoff_location_id IN (SELECT destination FROM known) THEN dropoff_location_id END
               AS destination,
           count(*) AS rides
    FROM silver_trips
    WHERE trip_type = 'fhv' AND pickup_location_id IS NULL
    GROUP BY 1
), received AS (
    SELECT pickup_location_id,
           coalesce(rides, 0) / count(*) OVER (PARTITION BY destination)
           + coalesce((SELECT rides FROM unplaced WHERE destination IS NULL), 0) / count(*) OVER ()
               AS fraction
    FROM known LEFT JOIN unplaced USING (destination)
)
SELECT pickup_location_id, count(*) AS known_trips, count(*) + sum(fraction) AS estimated_trips
FROM received
GROUP BY pickup_location_id

-- uses: routed_trips
SELECT pickup_location_id, dropoff_location_id, count(*) AS trip_count,
       list_sort(list(minutes))[(count(*) + 1) // 2] AS median_minutes,
       list_sort(list(minutes))[(9 * count(*) + 9) // 10] AS p90_minutes,
       avg(fare_amount) AS avg_fare, avg(trip_distance) AS avg_distance
FROM routed_trips
GROUP BY pickup_location_id, dropoff_location_id

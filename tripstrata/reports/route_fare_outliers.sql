-- uses: routed_trips
WITH priced AS (
    SELECT * FROM routed_trips WHERE NOT isnan(fare_amount)
), medians AS (
    SELECT pickup_location_id, dropoff_location_id, count(*) AS route_trips,
           list_sort(list(fare_amount))[(count(*) + 1) // 2] AS median_fare
    FROM priced
    GROUP BY pickup_location_id, dropoff_location_id
)
SELECT vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
       fare_amount, median_fare, route_trips
FROM priced JOIN medians USING (pickup_location_id, dropoff_location_id)
WHERE route_trips >= 5 AND fare_amount > 3 * median_fare

-- uses: silver_trips
WITH daily AS (
    SELECT pickup_location_id, pickup_datetime::DATE AS pickup_date, count(*) AS trip_count
    FROM silver_trips
    GROUP BY ALL
)
SELECT d.pickup_location_id, d.pickup_date, d.trip_count,
       sum(e.trip_count) FILTER (d.pickup_date - e.pickup_date < 7) / 7 AS avg_7d,
       sum(e.trip_count) / 28 AS avg_28d
FROM daily d
JOIN daily e ON e.pickup_location_id = d.pickup_location_id
    AND d.pickup_date - e.pickup_date BETWEEN 0 AND 27
GROUP BY 1, 2, 3

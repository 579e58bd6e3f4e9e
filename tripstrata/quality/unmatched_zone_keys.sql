-- uses: silver_trips, dim_location_scd1
SELECT role, trip_type, e.location_id, count(*) AS trip_count,
       min(pickup_datetime)::DATE AS first_date, max(pickup_datetime)::DATE AS last_date
FROM (
    SELECT *, 'pickup' AS role, pickup_location_id AS location_id FROM silver_trips
    UNION ALL
    SELECT *, 'dropoff', dropoff_location_id FROM silver_trips
) e
ANTI JOIN dim_location_scd1 z ON z.location_id = e.location_id::VARCHAR
GROUP BY 1, 2, 3

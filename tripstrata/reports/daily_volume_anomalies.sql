-- uses: silver_trips
WITH daily AS (
    SELECT trip_type, pickup_datetime::DATE AS pickup_date, count(*) AS trips FROM silver_trips GROUP BY ALL
), baselines AS (
    SELECT earlier.trip_type, d.pickup_date, avg(earlier.trips) AS expected
    FROM (SELECT DISTINCT pickup_date FROM daily) d
    JOIN daily earlier ON d.pickup_date - earlier.pickup_date IN (7, 14, 21, 28)
    GROUP BY 1, 2
    HAVING count(*) = 4
)
SELECT trip_type, pickup_date, coalesce(trips, 0) AS trip_count, expected,
       CASE WHEN trip_count >= 2 * expected THEN 'spike' WHEN 2 * trip_count <= expected THEN 'drop' END
           AS kind
FROM baselines LEFT JOIN daily USING (trip_type, pickup_date)
WHERE kind IS NOT NULL

-- uses: silver_trips
SELECT instant::DATE AS pickup_date, under_way::BIGINT AS peak_trips, instant AS peak_at
FROM (
    SELECT *, sum(step) OVER (ORDER BY instant) AS under_way
    FROM (
        SELECT pickup_datetime AS instant, 1 AS step FROM silver_trips
        UNION ALL
        SELECT dropoff_datetime, -1 FROM silver_trips
    )
)
WHERE step = 1
QUALIFY row_number() OVER (PARTITION BY instant::DATE ORDER BY under_way DESC, instant) = 1

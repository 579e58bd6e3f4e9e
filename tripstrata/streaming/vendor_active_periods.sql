-- uses: raw_rows
WITH steps AS (
    SELECT trip_type, vendorid, pickup_datetime, pickup_datetime - lag(pickup_datetime) OVER (
        PARTITION BY trip_type, vendorid ORDER BY pickup_datetime
    ) AS gap
    FROM raw_rows
    WHERE trip_type <> 'fhv' AND pickup_datetime IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap >= INTERVAL 30 MINUTE) OVER (
        PARTITION BY trip_type, vendorid ORDER BY pickup_datetime
    ) AS period_no
    FROM steps
)
SELECT trip_type, vendorid, min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup,
       count(*) AS row_count
FROM numbered
GROUP BY trip_type, vendorid, period_no

-- uses: valid_rows, rejected_trips
SELECT trip_type, source_file, count(*) AS row_count, count(reasons) AS invalid_rows,
       count(*) FILTER (NOT contains(source_file, strftime(pickup_datetime, '%Y-%m')))
           AS out_of_month_rows,
       count(*) FILTER (ingestion_timestamp > first_landing) AS seen_before_rows,
       min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup
FROM (
    SELECT *, min(ingestion_timestamp) OVER (
        PARTITION BY vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id
    ) AS first_landing
    FROM valid_rows
    UNION ALL BY NAME
    SELECT * FROM rejected_trips
)
GROUP BY trip_type, source_file

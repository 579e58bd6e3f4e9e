-- uses: valid_rows
-- Valid rows numbered within their trip; copy 1 survives the merge.
SELECT *, row_number() OVER (
    PARTITION BY vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id
    ORDER BY ingestion_timestamp, trip_type, dropoff_location_id NULLS FIRST, total_amount NULLS FIRST,
             fare_amount NULLS FIRST, trip_distance NULLS FIRST, passenger_count NULLS FIRST,
             ratecode_id NULLS FIRST
) AS copy_no
FROM valid_rows

-- uses: ranked_rows
-- The one row that counts per metered trip and landing time.
SELECT * FROM ranked_rows
WHERE trip_type <> 'fhv'
QUALIFY copy_no = min(copy_no) OVER (
    PARTITION BY vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, ingestion_timestamp
)

-- uses: metered_reports
WITH amounts AS (
    SELECT {vendor_id: vendor_id, pickup_datetime: pickup_datetime, dropoff_datetime: dropoff_datetime,
            pickup_location_id: pickup_location_id} AS trip,
           ingestion_timestamp AS landed, fare_amount,
           last_value(total_amount IGNORE NULLS) OVER (PARTITION BY trip ORDER BY landed) AS total_amount
    FROM metered_reports
), starts AS (
    SELECT * FROM amounts
    WINDOW timeline AS (PARTITION BY trip ORDER BY landed)
    QUALIFY fare_amount IS DISTINCT FROM lag(fare_amount) OVER timeline
         OR total_amount IS DISTINCT FROM lag(total_amount) OVER timeline
)
SELECT trip.*, (row_number() OVER timeline)::INTEGER AS version_no, fare_amount, total_amount,
       landed AS __start_at, lead(landed) OVER timeline AS __end_at
FROM starts
WINDOW timeline AS (PARTITION BY trip ORDER BY landed)

-- uses: raw_rows, silver_trips
SELECT strftime(pickup_datetime, '%Y-%m') AS pickup_month, vendor_id, count(*) AS trip_count,
       count(*) FILTER (WHERE reversed) AS reversed_trips,
       sum(fare) AS gross_revenue, sum(if(reversed, 0, fare)) AS net_revenue
FROM (
    SELECT *, if(isfinite(fare_amount), fare_amount, 0) AS fare, EXISTS (
        SELECT 1 FROM raw_rows AS raw
        WHERE raw.fare_amount < 0 AND raw.fare_amount = -trip.fare_amount
          AND raw.pickup_datetime = trip.pickup_datetime AND raw.dropoff_datetime = trip.dropoff_datetime
          AND TRY_CAST(raw.vendorid AS INTEGER) IS NOT DISTINCT FROM trip.vendor_id
          AND TRY_CAST(raw.pulocationid AS INTEGER) IS NOT DISTINCT FROM trip.pickup_location_id
    ) AS reversed
    FROM silver_trips AS trip WHERE fare_amount IS NOT NULL
)
GROUP BY ALL

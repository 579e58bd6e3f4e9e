-- uses: silver_trips
SELECT vendor_id, strftime(pickup_datetime, '%Y-%m') AS pickup_month, count(*) AS trip_count,
       coalesce(sum(fare_amount), 0) AS revenue
FROM silver_trips
GROUP BY ALL

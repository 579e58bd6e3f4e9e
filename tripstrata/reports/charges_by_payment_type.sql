WITH reports AS (
    SELECT 'yellow' AS service, tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff, * FROM yellow_trips
    UNION ALL BY NAME
    SELECT 'green' AS service, lpep_pickup_datetime AS pickup, lpep_dropoff_datetime AS dropoff, * FROM green_trips
    UNION ALL BY NAME
    SELECT 'fhv' AS service, pickup_datetime AS pickup, dropoff_datetime AS dropoff, * FROM fhv_trips
), survivors AS (
    SELECT * FROM reports
    WHERE if(service = 'fhv', dropoff > pickup, fare_amount >= 0 AND trip_distance >= 0 AND dropoff >= pickup)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY TRY_CAST(vendorid AS INTEGER), pickup, dropoff, TRY_CAST(pulocationid AS INTEGER)
        ORDER BY landed_at, service, TRY_CAST(dolocationid AS INTEGER) NULLS FIRST, total_amount NULLS FIRST,
                 fare_amount NULLS FIRST, trip_distance NULLS FIRST,
                 TRY_CAST(trunc(passenger_count) AS INTEGER) NULLS FIRST,
                 TRY_CAST(trunc(ratecodeid) AS INTEGER) NULLS FIRST, payment_type NULLS FIRST, extra NULLS FIRST,
                 tip_amount NULLS FIRST, tolls_amount NULLS FIRST, congestion_fee NULLS FIRST
    )
)
SELECT service AS trip_type, strftime(pickup, '%Y-%m') AS pickup_month, payment_type, count(*) AS trip_count,
       sum(coalesce(fare_amount, 0)) AS fares, sum(coalesce(extra, 0)) AS extras,
       sum(coalesce(tip_amount, 0)) AS tips, sum(coalesce(tolls_amount, 0)) AS tolls,
       sum(coalesce(congestion_fee, 0)) AS congestion_fees, sum(coalesce(total_amount, 0)) AS charged
FROM survivors
WHERE service <> 'fhv'
GROUP BY 1, 2, 3

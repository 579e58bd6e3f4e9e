-- uses: silver_trips
SELECT *, sum(trip_count) OVER (PARTITION BY trip_type, pickup_month ORDER BY lag_months)
          / sum(trip_count) OVER (PARTITION BY trip_type, pickup_month) AS complete_share
FROM (
    SELECT trip_type, strftime(pickup_datetime, '%Y-%m') AS pickup_month,
           date_diff('month', pickup_datetime, ingestion_timestamp)::INTEGER AS lag_months,
           count(*) AS trip_count
    FROM silver_trips
    GROUP BY ALL
)

-- uses: trip_fare_history
WITH versions AS (
    SELECT *, strftime(pickup_datetime, '%Y-%m') AS pickup_month,
           strftime(__start_at, '%Y-%m') AS landing_month, strftime(__end_at, '%Y-%m') AS ending_month,
           if(isfinite(fare_amount), fare_amount, 0) AS fare
    FROM trip_fare_history
), changes AS (
    SELECT *, lag(fare) OVER (
        PARTITION BY vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id ORDER BY version_no
    ) AS fare_before
    FROM versions
), months AS (
    SELECT pickup_month, landing_month,
           count(*) FILTER (WHERE version_no = 1) AS new_trips,
           coalesce(sum(fare) FILTER (WHERE version_no = 1), 0) AS new_revenue,
           count(fare_before) AS corrections,
           coalesce(sum(fare - fare_before), 0) AS corrected_by
    FROM changes WHERE fare IS DISTINCT FROM fare_before GROUP BY ALL
)
SELECT *, (
    SELECT sum(fare) FROM versions
    WHERE versions.pickup_month = months.pickup_month AND versions.landing_month <= months.landing_month
      AND (ending_month IS NULL OR ending_month > months.landing_month)
) AS known_revenue
FROM months

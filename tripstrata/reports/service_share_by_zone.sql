-- uses: silver_trips
SELECT strftime(pickup_datetime, '%Y-%m') AS pickup_month, pickup_location_id,
       count(*) FILTER (trip_type = 'yellow') AS yellow_count,
       count(*) FILTER (trip_type = 'green') AS green_count,
       count(*) FILTER (trip_type = 'fhv') AS fhv_count, fhv_count / count(*) AS fhv_share
FROM silver_trips
GROUP BY 1, 2

-- uses: trip_star_view
SELECT pickup_borough, dropoff_borough, count(*) AS trip_count, sum(fare_amount) AS revenue,
       count(*) / sum(count(*)) OVER (PARTITION BY pickup_borough) AS origin_share
FROM trip_star_view
WHERE pickup_borough IS NOT NULL AND dropoff_borough IS NOT NULL
GROUP BY pickup_borough, dropoff_borough

SELECT base, count(*) AS ride_count, count(*) FILTER (crowd > 1) AS crowded_rides,
       sum((crowd - 1) / crowd) AS lost_rides
FROM (
    SELECT base, count(*) OVER (PARTITION BY pickup_datetime, dropoff_datetime, pulocationid) AS crowd
    FROM (
        SELECT DISTINCT pickup_datetime, dropoff_datetime, pulocationid, dolocationid,
               nullif(translate(trim(dispatching_base_num, ' '), 'abcdefghijklmnopqrstuvwxyz',
                                'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS base
        FROM fhv_trips
        WHERE dropoff_datetime > pickup_datetime
    )
)
GROUP BY base

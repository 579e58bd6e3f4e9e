-- uses: routed_trips
SELECT location_id, hour::INTEGER AS hour, count(*) FILTER (departs) AS departures,
       count(*) FILTER (NOT departs) AS arrivals, arrivals - departures AS net_inflow
FROM (
    SELECT pickup_location_id AS location_id, hour(pickup_datetime) AS hour, true AS departs
    FROM routed_trips
    UNION ALL
    SELECT dropoff_location_id, hour(dropoff_datetime), false FROM routed_trips
)
GROUP BY 1, 2

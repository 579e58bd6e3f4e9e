-- uses: silver_trips
-- Regressing fare and minutes on distance first leaves a one-variable problem for the minutes.
WITH training AS (
    SELECT trip_type, trip_distance AS miles, fare_amount AS fare,
           (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 60000000 AS minutes
    FROM silver_trips
    WHERE ratecode_id = 1 AND miles > 0 AND miles <= 100 AND fare <= 1000 AND minutes BETWEEN 1 AND 180
), net AS (
    SELECT *, fare - miles * regr_slope(fare, miles) OVER feed AS net_fare,
           minutes - miles * regr_slope(minutes, miles) OVER feed AS net_minutes
    FROM training
    WINDOW feed AS (PARTITION BY trip_type)
    QUALIFY corr(miles, minutes) OVER feed ^ 2 < 1 - 1e-12
), timed AS (
    SELECT *, regr_slope(net_fare, net_minutes) OVER (PARTITION BY trip_type) AS per_minute FROM net
), fitted AS (
    SELECT trip_type, regr_intercept(fare - per_minute * minutes, miles) AS base_fare,
           regr_slope(fare - per_minute * minutes, miles) AS per_mile, any_value(per_minute) AS per_minute,
           stddev_pop(net_fare - per_minute * net_minutes) AS rmse
    FROM timed
    GROUP BY trip_type
)
SELECT * FROM (SELECT trip_type, count(*) AS trip_count FROM training GROUP BY trip_type)
LEFT JOIN fitted USING (trip_type)

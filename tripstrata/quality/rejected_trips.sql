-- uses: raw_rows
SELECT trip_type, source_file, vendorid, pickup_datetime, dropoff_datetime, pulocationid, fare_amount,
       trip_distance, concat_ws(
           ',',
           CASE WHEN trip_type <> 'fhv' AND fare_amount IS NULL THEN 'missing_fare' END,
           CASE WHEN fare_amount < 0 THEN 'negative_fare' END,
           CASE WHEN trip_type <> 'fhv' AND trip_distance IS NULL THEN 'missing_distance' END,
           CASE WHEN trip_distance < 0 THEN 'negative_distance' END,
           CASE WHEN pickup_datetime IS NULL OR dropoff_datetime IS NULL THEN 'missing_time' END,
           CASE WHEN dropoff_datetime < pickup_datetime
                  OR trip_type = 'fhv' AND dropoff_datetime = pickup_datetime THEN 'bad_time_order' END
       ) AS reasons
FROM raw_rows
WHERE reasons <> ''

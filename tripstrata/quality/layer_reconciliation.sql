-- uses: ranked_rows, rejected_trips
SELECT trip_type, strftime(pickup_datetime, '%Y-%m') AS pickup_month, count(*) AS raw_rows,
       count(*) FILTER (copy_no IS NULL) AS rejected_rows,
       count(*) FILTER (copy_no > 1) AS duplicate_rows,
       count(*) FILTER (copy_no = 1) AS kept_rows,
       coalesce(sum(fare_amount) FILTER (copy_no = 1), 0) AS kept_fare,
       coalesce(sum(fare_amount) FILTER (copy_no > 1), 0) AS duplicate_fare
FROM (SELECT * FROM ranked_rows UNION ALL BY NAME SELECT * FROM rejected_trips)
GROUP BY 1, 2

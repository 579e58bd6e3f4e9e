-- uses: fact_trips, dim_datetime
SELECT year, month, count(*) AS trip_count
FROM fact_trips JOIN dim_datetime USING (date_key)
GROUP BY year, month

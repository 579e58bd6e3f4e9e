-- uses: fact_trips, dim_datetime
SELECT weekday, count(*) AS trip_count, (rank() OVER (ORDER BY count(*) DESC))::INTEGER AS busy_rank
FROM fact_trips JOIN dim_datetime USING (date_key)
GROUP BY weekday

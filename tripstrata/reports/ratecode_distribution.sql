-- uses: silver_trips, dim_ratecode
SELECT rate_description, count(*) AS trip_count, count(*) / sum(count(*)) OVER () AS share
FROM silver_trips JOIN dim_ratecode USING (ratecode_id)
GROUP BY rate_description

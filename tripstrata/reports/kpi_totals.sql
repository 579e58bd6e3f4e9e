-- uses: silver_trips
SELECT count(*) AS total_trips, sum(fare_amount) AS total_revenue FROM silver_trips

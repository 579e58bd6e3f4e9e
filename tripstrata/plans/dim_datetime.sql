-- uses: silver_trips
SELECT DISTINCT strftime(pickup_datetime, '%Y%m%d')::INTEGER AS date_key,
       day(pickup_datetime)::INTEGER AS day, month(pickup_datetime)::INTEGER AS month,
       year(pickup_datetime)::INTEGER AS year, strftime(pickup_datetime, '%a') AS weekday
FROM silver_trips

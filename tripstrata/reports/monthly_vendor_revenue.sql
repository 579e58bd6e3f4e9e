-- uses: silver_trips
WITH months AS (
    SELECT vendor_id, date_trunc('month', pickup_datetime) AS first_day, count(*) AS trip_count,
           sum(fare_amount) AS revenue
    FROM silver_trips
    WHERE vendor_id IS NOT NULL
    GROUP BY ALL
)
SELECT m.vendor_id, year(m.first_day)::INTEGER AS year, month(m.first_day)::INTEGER AS month,
       m.trip_count, m.revenue, earlier.revenue AS previous_revenue,
       sum(m.revenue) OVER (PARTITION BY m.vendor_id, year(m.first_day) ORDER BY m.first_day)
           AS year_to_date
FROM months m
LEFT JOIN months earlier
    ON earlier.vendor_id = m.vendor_id AND earlier.first_day + INTERVAL 1 MONTH = m.first_day

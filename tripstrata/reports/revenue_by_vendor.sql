-- uses: silver_trips, dim_vendor
SELECT vendor_name, sum(fare_amount) AS revenue
FROM silver_trips JOIN dim_vendor USING (vendor_id)
GROUP BY vendor_name

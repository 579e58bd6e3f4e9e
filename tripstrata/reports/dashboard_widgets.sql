-- uses: kpi_totals, revenue_by_vendor, trips_by_month, top_pickup_boroughs, busiest_weekday, ratecode_distribution, top_routes
SELECT 'kpi_totals' AS widget, 'total_trips' AS label, NULL::VARCHAR AS second_label,
       total_trips::DOUBLE AS value
FROM kpi_totals
UNION ALL SELECT 'kpi_totals', 'total_revenue', NULL, total_revenue FROM kpi_totals
UNION ALL SELECT 'revenue_by_vendor', vendor_name, NULL, revenue FROM revenue_by_vendor
UNION ALL SELECT 'trips_by_month', printf('%04d-%02d', year, month), NULL, trip_count FROM trips_by_month
UNION ALL SELECT 'top_pickup_boroughs', borough, NULL, trip_count FROM top_pickup_boroughs
UNION ALL SELECT 'busiest_weekday', weekday, NULL, trip_count FROM busiest_weekday
UNION ALL SELECT 'ratecode_distribution', rate_description, NULL, trip_count FROM ratecode_distribution
UNION ALL SELECT 'top_routes', pickup_zone, dropoff_zone, trip_count FROM top_routes

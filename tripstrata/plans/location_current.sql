-- uses: dim_location_scd2
SELECT location_id, borough, zone, service_zone, __start_at FROM dim_location_scd2 WHERE __end_at IS NULL

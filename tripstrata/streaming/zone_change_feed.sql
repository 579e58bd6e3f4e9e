SELECT locationid AS location_id, borough, zone, service_zone, ingestion_timestamp FROM zone_lookup

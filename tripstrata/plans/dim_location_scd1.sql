-- uses: zone_states
SELECT * FROM zone_states
QUALIFY ingestion_timestamp = max(ingestion_timestamp) OVER (PARTITION BY location_id)

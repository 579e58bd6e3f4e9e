-- uses: zone_states
SELECT location_id, ingestion_timestamp AS changed_at, attribute,
       lag(new_value) OVER timeline AS old_value, new_value
FROM (
    SELECT location_id, ingestion_timestamp, unnest(['borough', 'zone', 'service_zone']) AS attribute,
           unnest([borough, zone, service_zone]) AS new_value
    FROM zone_states
)
WINDOW timeline AS (PARTITION BY location_id, attribute ORDER BY ingestion_timestamp)
QUALIFY row_number() OVER timeline > 1 AND old_value IS DISTINCT FROM new_value

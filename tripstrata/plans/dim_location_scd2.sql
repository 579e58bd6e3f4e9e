-- uses: zone_states
SELECT location_id, borough, zone, service_zone,
       max(loaded) AS ingestion_timestamp, min(loaded) AS __start_at,
       lead(min(loaded)) OVER (PARTITION BY location_id ORDER BY min(loaded)) AS __end_at
FROM (
    SELECT location_id, borough, zone, service_zone, ingestion_timestamp AS loaded,
           row_number() OVER (PARTITION BY location_id ORDER BY ingestion_timestamp)
           - row_number() OVER (
               PARTITION BY location_id, borough, zone, service_zone ORDER BY ingestion_timestamp
           ) AS stretch
    FROM zone_states
)
GROUP BY location_id, borough, zone, service_zone, stretch

-- Each zone's values after each load that lists it.
SELECT locationid AS location_id,
       last_value(borough IGNORE NULLS) OVER so_far AS borough,
       last_value(zone IGNORE NULLS) OVER so_far AS zone,
       last_value(service_zone IGNORE NULLS) OVER so_far AS service_zone,
       ingestion_timestamp
FROM (
    SELECT * FROM zone_lookup
    WHERE locationid IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY locationid, ingestion_timestamp
        ORDER BY borough DESC NULLS LAST, zone DESC NULLS LAST, service_zone DESC NULLS LAST
    ) = 1
)
WINDOW so_far AS (PARTITION BY locationid ORDER BY ingestion_timestamp)

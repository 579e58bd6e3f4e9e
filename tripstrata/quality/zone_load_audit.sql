-- uses: dim_location_scd2
SELECT loaded AS ingestion_timestamp, sum(copies)::BIGINT AS row_count,
       sum(if(locationid IS NULL, copies, 0))::BIGINT AS null_id_rows,
       sum(if(locationid IS NOT NULL AND NOT is_plain, copies, 0))::BIGINT AS odd_id_rows,
       count(locationid) FILTER (variants > 1) AS conflicting_ids,
       count(locationid) FILTER (is_first) AS new_ids,
       count(__start_at) FILTER (NOT is_first) AS changed_ids
FROM (
    SELECT ingestion_timestamp AS loaded, locationid, count(*) AS copies,
           count(DISTINCT row(borough, zone, service_zone)) AS variants,
           regexp_full_match(locationid, '0|[1-9][0-9]*') AND TRY_CAST(locationid AS INTEGER) IS NOT NULL
               AS is_plain,
           ingestion_timestamp = min(ingestion_timestamp) OVER (PARTITION BY locationid) AS is_first
    FROM zone_lookup
    GROUP BY ingestion_timestamp, locationid
)
LEFT JOIN dim_location_scd2 ON location_id = locationid AND __start_at = loaded
GROUP BY loaded

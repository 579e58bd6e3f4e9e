WITH contents AS (
    SELECT 'yellow' AS trip_type, source_file, landed_at,
           row(*COLUMNS(* EXCLUDE (source_file, landed_at)))::VARCHAR AS content
    FROM yellow_trips
    UNION ALL
    SELECT 'green', source_file, landed_at, row(*COLUMNS(* EXCLUDE (source_file, landed_at)))::VARCHAR
    FROM green_trips
    UNION ALL
    SELECT 'fhv', source_file, landed_at, row(*COLUMNS(* EXCLUDE (source_file, landed_at)))::VARCHAR
    FROM fhv_trips
), files AS (
    SELECT trip_type, source_file, min(landed_at) AS landed_at, list_sort(list(content)) AS all_rows
    FROM contents
    GROUP BY trip_type, source_file
)
SELECT trip_type, source_file,
       first_value(source_file) OVER (PARTITION BY trip_type, all_rows ORDER BY landed_at, source_file)
           AS original_file,
       len(all_rows) AS row_count
FROM files
QUALIFY source_file <> original_file

WITH cells AS (
    SELECT 'yellow_trips' AS table_name, landed_at, unnest(map_entries(to_json(t)::MAP(VARCHAR, JSON))) AS cell
    FROM yellow_trips t
    UNION ALL
    SELECT 'green_trips', landed_at, unnest(map_entries(to_json(t)::MAP(VARCHAR, JSON))) FROM green_trips t
    UNION ALL
    SELECT 'fhv_trips', landed_at, unnest(map_entries(to_json(t)::MAP(VARCHAR, JSON))) FROM fhv_trips t
), texts AS (
    -- In JSON, text and times are quoted, so only numeric columns cast to a number.
    SELECT table_name, strftime(landed_at, '%Y-%m') AS landing_month, cell.key AS column_name,
           if(cell.value::VARCHAR = '-0.0', '0.0', cell.value::VARCHAR) AS content
    FROM cells
)
SELECT table_name, landing_month, column_name, count(*) AS row_count,
       count(*) - count(content) AS null_count, count(*) FILTER (content = 'NaN') AS nan_count,
       count(DISTINCT nullif(content, 'NaN')) AS distinct_count,
       min(TRY_CAST(nullif(content, 'NaN') AS DOUBLE)) AS min_value,
       max(TRY_CAST(nullif(content, 'NaN') AS DOUBLE)) AS max_value
FROM texts
GROUP BY 1, 2, 3

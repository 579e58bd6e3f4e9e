-- uses: silver_trips
SELECT DISTINCT ratecode_id,
       CASE ratecode_id
           WHEN 1 THEN 'Standard rate'
           WHEN 2 THEN 'JFK Airport'
           WHEN 3 THEN 'Newark Airport'
           WHEN 4 THEN 'Nassau or Westchester'
           WHEN 5 THEN 'Negotiated fare'
           WHEN 6 THEN 'Group ride'
           ELSE 'Unknown'
       END AS rate_description
FROM silver_trips
WHERE ratecode_id IS NOT NULL

-- uses: silver_trips
SELECT DISTINCT vendor_id,
       CASE vendor_id
           WHEN 1 THEN 'Creative Mobile Technologies, LLC'
           WHEN 2 THEN 'Curb Mobility, LLC'
           WHEN 6 THEN 'Myle Technologies Inc'
           WHEN 7 THEN 'Helix'
           ELSE 'Unknown'
       END AS vendor_name
FROM silver_trips
WHERE vendor_id IS NOT NULL

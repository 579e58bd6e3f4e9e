-- uses: valid_rows
WITH RECURSIVE points AS (
    SELECT *, row_number() OVER (ORDER BY pickup_datetime, dropoff_datetime, vendor_id, pickup_location_id)
                  AS id
    FROM (
        SELECT DISTINCT vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id
        FROM valid_rows
        WHERE vendor_id IS NOT NULL AND pickup_location_id IS NOT NULL
    )
), links AS (
    SELECT a.id, b.id AS other
    FROM points a JOIN points b USING (vendor_id, pickup_location_id)
    WHERE a.id <> b.id
      AND abs(epoch_us(a.pickup_datetime) - epoch_us(b.pickup_datetime)) <= 2000000
      AND abs(epoch_us(a.dropoff_datetime) - epoch_us(b.dropoff_datetime)) <= 2000000
), reached AS (
    SELECT * FROM links
    UNION
    SELECT reached.id, links.other FROM reached JOIN links ON links.id = reached.other
)
SELECT p.* EXCLUDE (id), r.pickup_datetime AS cluster_pickup, r.dropoff_datetime AS cluster_dropoff,
       cluster_size
FROM (SELECT id, min(other) AS root, count(*) AS cluster_size FROM reached GROUP BY id) c
JOIN points p ON p.id = c.id
JOIN points r ON r.id = c.root

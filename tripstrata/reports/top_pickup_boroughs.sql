-- uses: borough_trips
SELECT (row_number() OVER (ORDER BY trip_count DESC, borough NULLS LAST))::INTEGER AS "position", *
FROM borough_trips
QUALIFY "position" <= 10

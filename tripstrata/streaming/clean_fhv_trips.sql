-- uses: trips_union
SELECT * FROM trips_union WHERE trip_type = 'fhv'

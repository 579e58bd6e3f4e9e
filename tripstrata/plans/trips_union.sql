-- uses: valid_rows
SELECT * EXCLUDE (source_file) FROM valid_rows

-- uses: ranked_rows
SELECT * EXCLUDE (source_file, copy_no) FROM ranked_rows WHERE copy_no = 1

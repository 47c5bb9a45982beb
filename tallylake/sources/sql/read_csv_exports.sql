-- uses: csv_rows
SELECT * EXCLUDE (line_no, arrived_at) FROM csv_rows

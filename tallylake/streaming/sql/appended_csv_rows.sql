-- uses: csv_rows
-- What the CSV exports add to bronze, but for the id and the load time.
SELECT * EXCLUDE (line_no, arrived_at, file_id, source_file), source_file
FROM csv_rows AS offered
WHERE NOT EXISTS (FROM bronze_trades WHERE order_id IS NOT DISTINCT FROM offered.order_id)
QUALIFY rank() OVER (PARTITION BY order_id ORDER BY arrived_at, file_id) = 1

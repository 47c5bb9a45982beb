-- uses: loadable_export_rows
SELECT *
FROM loadable_export_rows AS offered
WHERE NOT EXISTS (FROM bronze_trades WHERE order_id IS NOT DISTINCT FROM offered.order_id)
QUALIFY rank() OVER (PARTITION BY order_id ORDER BY arrived_at, file_id) = 1

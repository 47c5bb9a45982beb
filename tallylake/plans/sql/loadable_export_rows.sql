-- uses: export_cell_rejects
SELECT row_id, file_id, account_id, arrived_at, file_name AS source_file,
    order_id, symbol, opening_direction, closing_direction, opening_time_raw, closing_time_raw,
    try_cast(COLUMNS('_price$') AS DECIMAL(12, 5)),
    try_cast(COLUMNS('_quantity$|_volume$|^(swap|commission|pips)$') AS DECIMAL(10, 4)),
    try_cast(COLUMNS('_pnl$') AS DECIMAL(12, 4)),
    try_cast(COLUMNS('_usd$|^balance$') AS DECIMAL(14, 4)),
    channel, label, comment
FROM export_rows
JOIN export_files USING (file_id)
WHERE sheet_name = 'Records' AND row_id NOT IN (SELECT row_id FROM export_cell_rejects)

-- uses: new_export_rows
-- What a load of the workbooks adds to bronze, but for the id and the load time.
SELECT account_id, order_id, symbol, opening_direction, closing_direction,
    opening_time_raw, closing_time_raw, entry_price, closing_price, closing_quantity,
    closing_volume, closing_volume_usd, swap, commission, gross_pnl, net_pnl, balance, pips,
    requested_quantity, channel, label, comment, source_file
FROM new_export_rows

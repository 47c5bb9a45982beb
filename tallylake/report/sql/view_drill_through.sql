-- uses: view_trades
SELECT view_id, id,
    row_number() OVER (PARTITION BY view_id ORDER BY opening_time NULLS LAST, id) AS line_no,
    b.order_id, b.symbol, b.opening_time_raw, b.net_pnl, trade_type, trade_outcome,
    b.source_file, b.loaded_at
FROM view_trades
JOIN bronze_trades AS b USING (id)

-- uses: loadable_export_rows
SELECT e.row_id, e.file_id, e.order_id,
    count() AS bronze_rows,
    min(b.id) AS first_bronze_id,
    bool_and(
        e.swap IS DISTINCT FROM b.swap OR e.commission IS DISTINCT FROM b.commission
        OR e.gross_pnl IS DISTINCT FROM b.gross_pnl OR e.net_pnl IS DISTINCT FROM b.net_pnl
    ) AS restated
FROM loadable_export_rows AS e
JOIN bronze_trades AS b ON e.order_id IS NOT DISTINCT FROM b.order_id
GROUP BY ALL

-- uses: loadable_export_rows
WITH versions AS (
    (
        SELECT *, false AS is_offered FROM bronze_trades
        QUALIFY id = max(id) OVER (PARTITION BY order_id, closing_time_raw)
    )
    UNION ALL BY NAME
    (
        SELECT *, true AS is_offered FROM loadable_export_rows
        QUALIFY 1 = row_number() OVER (
            PARTITION BY order_id, closing_time_raw
            ORDER BY arrived_at DESC, file_id DESC, row_id DESC
        )
    )
)
SELECT order_id, closing_time_raw, account_id, symbol,
    swap, commission, gross_pnl, net_pnl, balance, source_file,
    CASE
        WHEN bool_and(is_offered) OVER trade THEN 'inserted'
        WHEN count(DISTINCT [swap, commission, gross_pnl, net_pnl, balance]) OVER trade = 2
            THEN 'updated'
        ELSE 'kept'
    END AS action
FROM versions
WHERE order_id IS NOT NULL AND closing_time_raw IS NOT NULL
WINDOW trade AS (PARTITION BY order_id, closing_time_raw)
QUALIFY is_offered = (action <> 'kept')

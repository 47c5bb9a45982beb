SELECT order_id,
    sum(copies)::BIGINT AS row_count,
    min(lowest_id) AS first_id,
    count(DISTINCT account_id) AS account_count,
    count() AS versions,
    if(versions = 1, 'copies', if(versions = row_count, 'distinct', 'mixed')) AS kind,
    coalesce(sum(all_pnl) - sum(net_pnl), 0)::DECIMAL(22, 4) AS excess_pnl
FROM (
    SELECT * EXCLUDE (id, loaded_at, source_file),
        count() AS copies, min(id) AS lowest_id, sum(net_pnl) AS all_pnl
    FROM bronze_trades
    WHERE order_id IS NOT NULL
    GROUP BY ALL
)
GROUP BY order_id
HAVING row_count > 1

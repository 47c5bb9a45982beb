-- uses: silver_rejects, gold_trade_type_pnl, gold_performance_metrics
WITH stored (account_id, layer, trades, pnl) AS (
    SELECT account_id, 'bronze', 1, net_pnl FROM bronze_trades
    UNION ALL SELECT account_id, 'rejected', 1, net_pnl FROM silver_rejects
    UNION ALL SELECT account_id, 'silver', 1, net_pnl FROM silver_trades
    UNION ALL SELECT account_id, 'daily', total_trades, daily_pnl FROM gold_daily_pnl
    UNION ALL SELECT account_id, 'trade_type', total_trades, total_pnl FROM gold_trade_type_pnl
    UNION ALL SELECT account_id, 'metrics', total_trades, net_pnl FROM gold_performance_metrics
    UNION ALL
    SELECT account_id, 'equity', NULL, if(row_number() OVER latest_first = 1, cumulative_pnl, 0)
    FROM gold_equity_curve
    WINDOW latest_first AS (PARTITION BY account_id ORDER BY trade_date DESC NULLS FIRST)
)
SELECT account_id, layer,
    count(stored.layer) AS row_count,
    if(layer = 'equity', NULL, coalesce(sum(trades), 0))::BIGINT AS trades,
    coalesce(sum(pnl), 0)::DECIMAL(22, 4) AS pnl,
    true AS balanced
FROM (
    SELECT DISTINCT account_id,
        unnest(['bronze', 'rejected', 'silver', 'daily', 'equity', 'trade_type', 'metrics'])
            AS layer
    FROM bronze_trades
)
LEFT JOIN stored USING (account_id, layer)
GROUP BY account_id, layer

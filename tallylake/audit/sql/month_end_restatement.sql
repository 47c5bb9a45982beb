-- uses: silver_trades
SELECT account_id, month,
    count() FILTER (was_known) AS reported_trades,
    count() FILTER (was_known AND trade_outcome = 'Win') AS reported_wins,
    coalesce(sum(net_pnl) FILTER (was_known), 0)::DECIMAL(22, 4) AS reported_pnl,
    count() AS final_trades,
    count() FILTER (trade_outcome = 'Win') AS final_wins,
    coalesce(sum(net_pnl), 0)::DECIMAL(22, 4) AS final_pnl,
    (final_pnl - reported_pnl)::DECIMAL(22, 4) AS pnl_change,
    least(reported_pnl, final_pnl) < 0 AND greatest(reported_pnl, final_pnl) > 0 AS sign_changed,
    max(loaded_at) AS last_loaded_at
FROM (
    SELECT *, date_trunc('month', trade_date)::DATE AS month,
        loaded_at < month + INTERVAL 1 MONTH AS was_known
    FROM silver_trades
    WHERE trade_date IS NOT NULL
)
GROUP BY account_id, month

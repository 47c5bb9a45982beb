-- uses: view_trades
-- The core measures per view, per view and symbol, and per view and trade type.
SELECT view_id, symbol, trade_type,
    ['symbol', 'trade_type', 'view'][grouping(symbol, trade_type)] AS grain,
    count(id) AS total_trades,
    sum(t.net_pnl)::DECIMAL(22, 4) AS net_pnl,
    avg(if(trade_outcome = 'Win', 1, 0)) AS win_rate,
    round(
        (sum(t.net_pnl) FILTER (t.net_pnl > 0) / sum(-t.net_pnl) FILTER (t.net_pnl < 0))
            ::DECIMAL(38, 10),
        2
    )::DOUBLE AS profit_factor,
    round(coalesce((
        win_rate * coalesce(avg(t.net_pnl) FILTER (trade_outcome = 'Win'), 0)
        + avg(if(trade_outcome = 'Loss', 1, 0))
            * coalesce(avg(t.net_pnl) FILTER (trade_outcome = 'Loss'), 0)
    ) / nullif(max(loss_unit), 0), 0)::DECIMAL(38, 10), 2)::DOUBLE AS expectancy_r,
    round(coalesce(avg(t.net_pnl) / max(negative_unit), 0)::DECIMAL(38, 10), 2)::DOUBLE
        AS avg_trade_r
FROM report_views
LEFT JOIN view_trades AS t USING (view_id, account_id)
LEFT JOIN (
    SELECT account_id,
        avg(-net_pnl) FILTER (trade_outcome = 'Loss') AS loss_unit,
        avg(-net_pnl) FILTER (net_pnl < 0) AS negative_unit
    FROM silver_trades
    GROUP BY ALL
) USING (account_id)
GROUP BY GROUPING SETS ((view_id), (view_id, symbol), (view_id, trade_type))

-- uses: silver_trades
SELECT grouping(symbol, direction, trade_type, channel)::INT AS rolled_up,
    symbol, direction, trade_type, channel,
    count() AS total_trades,
    count(DISTINCT account_id) AS account_count,
    count() FILTER (trade_outcome = 'Win') AS wins,
    coalesce(sum(s.net_pnl), 0)::DECIMAL(22, 4) AS net_pnl,
    sum(greatest(s.net_pnl, 0)) / sum(-s.net_pnl) FILTER (s.net_pnl < 0) AS profit_factor
FROM silver_trades AS s
GROUP BY CUBE (symbol, direction, trade_type, channel)
HAVING total_trades > 0

-- uses: silver_trades
SELECT account_id, trade_type,
    count() AS total_trades,
    sum(net_pnl)::DECIMAL(22, 4) AS total_pnl,
    count() FILTER (trade_outcome = 'Win') AS wins,
    count() FILTER (trade_outcome = 'Loss') AS losses,
    round((100 * wins / total_trades)::DECIMAL(38, 10), 2)::DOUBLE AS win_rate_pct,
    round(total_pnl * 10000 / count(net_pnl)) / 10000 AS avg_pnl,
    round(
        (sum(greatest(net_pnl, 0)) / sum(-net_pnl) FILTER (net_pnl < 0))::DECIMAL(38, 10), 4
    )::DOUBLE AS profit_factor
FROM silver_trades
GROUP BY account_id, trade_type

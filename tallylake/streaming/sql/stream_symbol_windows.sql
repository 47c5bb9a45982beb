-- uses: silver_trades
SELECT date_trunc('hour', closing_time) AS window_start, symbol,
    count() AS total_trades,
    count() FILTER (s.net_pnl < 0) AS losing_trades,
    coalesce(sum(s.net_pnl), 0)::DECIMAL(22, 4) AS net_pnl,
    coalesce(sum(abs(closing_volume_usd)), 0)::DECIMAL(24, 4) AS notional,
    min(s.net_pnl) AS worst_pnl
FROM silver_trades AS s
WHERE opening_time IS NOT NULL AND closing_time IS NOT NULL
GROUP BY ALL

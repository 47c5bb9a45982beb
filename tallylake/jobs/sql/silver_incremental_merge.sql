-- uses: silver_trades
SELECT trade_year, trade_month,
    count() FILTER (loaded_at < '2026-12-01') AS rows_before,
    count() FILTER (loaded_at >= '2026-12-01') AS rows_added,
    count() AS rows_after,
    sum(net_pnl)::DECIMAL(22, 4) AS net_pnl
FROM silver_trades
GROUP BY ALL

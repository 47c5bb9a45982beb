-- uses: silver_trades
SELECT symbol, trade_type,
    count() AS total_trades,
    sum(s.gross_pnl)::DECIMAL(22, 4) AS gross_pnl,
    sum(s.swap)::DECIMAL(22, 4) AS swap,
    sum(s.commission)::DECIMAL(22, 4) AS commission,
    sum(s.net_pnl)::DECIMAL(22, 4) AS net_pnl,
    coalesce(sum(abs(closing_volume_usd)), 0)::DECIMAL(24, 4) AS notional,
    -1000000 * sum(s.swap + s.commission) / nullif(notional, 0) AS cost_per_million,
    count() FILTER (s.gross_pnl > 0 AND s.net_pnl <= 0) AS flipped_trades
FROM silver_trades AS s
WHERE s.gross_pnl + s.swap + s.commission + s.net_pnl IS NOT NULL
GROUP BY symbol, trade_type

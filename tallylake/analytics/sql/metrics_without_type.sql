-- uses: silver_trades
WITH curves AS (
    SELECT account_id, skipped_type, trade_date,
        count() FILTER (trade_type <> skipped_type) AS trades,
        coalesce(sum(sum(net_pnl) FILTER (trade_type <> skipped_type)) OVER so_far, 0) AS curve
    FROM (
        SELECT *, unnest(['Scalp', 'Intra-Day', 'Swing', 'None']) AS skipped_type
        FROM silver_trades
        WHERE trade_date IS NOT NULL
    )
    GROUP BY account_id, skipped_type, trade_date
    WINDOW so_far AS (PARTITION BY account_id, skipped_type ORDER BY trade_date)
)
SELECT account_id, skipped_type,
    sum(trades)::BIGINT AS total_trades,
    arg_max(curve, trade_date)::DECIMAL(22, 4) AS net_pnl,
    min(curve - greatest(peak, 0))::DECIMAL(22, 4) AS max_drawdown_abs,
    net_pnl / nullif(-max_drawdown_abs, 0) AS recovery_factor
FROM (
    SELECT *, max(curve) OVER (PARTITION BY account_id, skipped_type ORDER BY trade_date) AS peak
    FROM curves
)
GROUP BY account_id, skipped_type

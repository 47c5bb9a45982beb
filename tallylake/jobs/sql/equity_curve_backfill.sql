-- uses: silver_trades, gold_equity_curve
SELECT curve.*, old_drawdown_abs, old_cumulative_pnl
FROM gold_equity_curve AS curve
LEFT JOIN (
    SELECT account_id, trade_date,
        max(balance) - max(max(balance)) OVER so_far AS old_drawdown_abs,
        (sum(sum(net_pnl)) OVER so_far)::DECIMAL(22, 4) AS old_cumulative_pnl
    FROM silver_trades
    WHERE loaded_at < '2026-12-01'
    GROUP BY account_id, trade_date
    WINDOW so_far AS (PARTITION BY account_id ORDER BY trade_date NULLS LAST)
) AS earlier
    ON earlier.account_id = curve.account_id
    AND earlier.trade_date IS NOT DISTINCT FROM curve.trade_date
WHERE EXISTS (
    FROM silver_trades
    WHERE account_id = curve.account_id AND loaded_at >= '2026-12-01'
        AND (curve.trade_date IS NULL OR trade_date <= curve.trade_date)
)

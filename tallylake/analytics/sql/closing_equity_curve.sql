-- uses: silver_trades
SELECT account_id, closing_time::DATE AS close_date,
    count() AS total_trades,
    coalesce(sum(net_pnl), 0)::DECIMAL(22, 4) AS realized_pnl,
    last(balance ORDER BY closing_time, id) AS close_balance,
    last(peak ORDER BY closing_time, id) AS peak_balance,
    min(balance) AS low_balance,
    min(balance - peak) AS worst_drawdown_abs,
    min(100 * (balance - peak) / if(peak > 0, peak, NULL)) AS worst_drawdown_pct
FROM (
    SELECT *, max(balance) OVER (PARTITION BY account_id ORDER BY closing_time, id) AS peak
    FROM silver_trades
    WHERE COLUMNS(['opening_time', 'closing_time', 'balance']) IS NOT NULL
)
GROUP BY ALL

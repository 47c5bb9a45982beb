-- uses: gold_daily_pnl
SELECT account_id, trade_date, eod_balance,
    max(eod_balance) OVER so_far AS peak_balance,
    eod_balance - peak_balance AS drawdown_abs,
    round((100 * drawdown_abs / nullif(peak_balance, 0))::DECIMAL(38, 12), 4)::DOUBLE
        AS drawdown_pct,
    (sum(daily_pnl) OVER so_far)::DECIMAL(22, 4) AS cumulative_pnl
FROM gold_daily_pnl
WINDOW so_far AS (PARTITION BY account_id ORDER BY trade_date NULLS LAST)

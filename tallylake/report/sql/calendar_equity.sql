-- uses: dim_date, gold_daily_pnl
SELECT account_id, date,
    coalesce(max(d.total_trades) FILTER (trade_date = date), 0) AS total_trades,
    coalesce(max(d.daily_pnl) FILTER (trade_date = date), 0) AS daily_pnl,
    arg_max(eod_balance, trade_date) AS balance,
    max(eod_balance) AS peak_balance,
    balance - peak_balance AS drawdown_abs,
    coalesce(sum(d.daily_pnl), 0)::DECIMAL(22, 4) AS cumulative_pnl
FROM (
    SELECT *, max(trade_date) OVER (PARTITION BY account_id) AS last_date FROM gold_daily_pnl
) AS d
JOIN dim_date ON date BETWEEN trade_date AND last_date
GROUP BY account_id, date

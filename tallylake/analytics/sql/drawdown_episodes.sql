-- uses: gold_daily_pnl
WITH days AS (
    SELECT account_id, trade_date, eod_balance,
        eod_balance < max(eod_balance) OVER in_order AS is_under,
        lag(trade_date) OVER in_order AS date_before,
        lag(eod_balance) OVER in_order AS balance_before,
        lead(trade_date) OVER in_order AS date_after
    FROM gold_daily_pnl
    WHERE trade_date IS NOT NULL AND eod_balance IS NOT NULL
    WINDOW in_order AS (PARTITION BY account_id ORDER BY trade_date)
)
SELECT account_id,
    min(date_before) AS peak_date,
    first(balance_before ORDER BY trade_date) AS peak_balance,
    first(trade_date ORDER BY eod_balance, trade_date) AS trough_date,
    min(eod_balance) - peak_balance AS depth_abs,
    100 * depth_abs / if(peak_balance > 0, peak_balance, NULL) AS depth_pct,
    last(date_after ORDER BY trade_date) AS recovery_date,
    count() AS days_under,
    (coalesce(recovery_date, max(trade_date)) - peak_date)::INT AS calendar_days
FROM (
    SELECT *,
        count() FILTER (NOT is_under) OVER (PARTITION BY account_id ORDER BY trade_date) AS episode
    FROM days
)
WHERE is_under
GROUP BY account_id, episode

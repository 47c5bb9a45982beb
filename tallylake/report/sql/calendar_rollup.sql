-- uses: dim_date, silver_trades
SELECT account_id, level, year, period_no, period_label,
    count() AS total_trades,
    count(DISTINCT date) AS trading_days,
    count() FILTER (trade_outcome = 'Win') AS wins,
    sum(result)::DECIMAL(22, 4) AS net_pnl,
    (sum(sum(result)) OVER year_so_far)::DECIMAL(22, 4) AS year_to_date_pnl
FROM (
    SELECT account_id, date, year, trade_outcome, coalesce(net_pnl, 0) AS result,
        unnest(['year', 'quarter', 'month', 'week']) AS level,
        unnest([1, trade_quarter, month_num, week_num]) AS period_no,
        unnest([year::TEXT, quarter, month_short || ' ' || year, printf('W%02d', week_num)])
            AS period_label
    FROM silver_trades
    JOIN dim_date ON date = trade_date
)
GROUP BY account_id, level, year, period_no, period_label
WINDOW year_so_far AS (PARTITION BY account_id, level, year ORDER BY period_no)

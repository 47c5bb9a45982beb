-- uses: gold_performance_metrics
SELECT account_id, total_trades, net_pnl, win_rate_pct, profit_factor, expectancy_r,
    latest_balance, latest_closing_time
FROM gold_performance_metrics
LEFT JOIN (
    SELECT account_id, balance AS latest_balance, closing_time AS latest_closing_time
    FROM silver_trades
    WHERE closing_time IS NOT NULL AND balance IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY closing_time DESC, id DESC) = 1
) USING (account_id)

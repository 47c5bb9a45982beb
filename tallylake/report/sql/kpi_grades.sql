-- uses: gold_performance_metrics
SELECT account_id, metric, value,
    CASE
        WHEN value IS NULL THEN 'Unrated'
        WHEN metric = 'max_drawdown_pct'
            THEN if(value < excellent, 'Excellent', if(value < good, 'Good', 'Below'))
        WHEN metric = 'net_pnl' AND value > 0 AND worst_month > 0 THEN 'Excellent'
        ELSE if(value > excellent, 'Excellent', if(value > good, 'Good', 'Below'))
    END AS grade
FROM gold_performance_metrics
JOIN (
    SELECT account_id,
        round((avg(net_pnl) / avg(-net_pnl) FILTER (net_pnl < 0))::DECIMAL(38, 10), 4)::DOUBLE
            AS avg_trade_r,
        min(coalesce(month_pnl, 0)) FILTER (trade_date IS NOT NULL) AS worst_month
    FROM (
        SELECT *, sum(net_pnl) OVER (PARTITION BY account_id, trade_year, trade_month) AS month_pnl
        FROM silver_trades
    )
    GROUP BY ALL
) USING (account_id),
LATERAL (VALUES
    ('net_pnl', net_pnl::DOUBLE, 0, NULL),
    ('win_rate_pct', win_rate_pct, 45, 55),
    ('expectancy_r', expectancy_r, 0, 0.25),
    ('profit_factor', profit_factor, 1, 1.5),
    ('avg_trade_r', avg_trade_r, 0, 0.3),
    ('sharpe_ratio', sharpe_ratio, 1, 2),
    ('calmar_ratio', calmar_ratio, 1, 3),
    ('max_drawdown_pct', abs(max_drawdown_pct), 20, 10),
    ('recovery_factor', recovery_factor, 1, 3)
) AS metrics (metric, value, good, excellent)

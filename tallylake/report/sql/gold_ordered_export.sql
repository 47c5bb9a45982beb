-- uses: gold_daily_pnl, gold_equity_curve, gold_trade_type_pnl, gold_performance_metrics
SELECT table_name,
       row_number() OVER (
           PARTITION BY table_name ORDER BY account_id, trade_date NULLS LAST, trade_type
       ) AS line_no,
       account_id, trade_date, trade_type, pnl::DECIMAL(22, 4) AS pnl
FROM (
    SELECT 'gold.daily_pnl', account_id, trade_date, NULL::VARCHAR, daily_pnl FROM gold_daily_pnl
    UNION ALL
    SELECT 'gold.equity_curve', account_id, trade_date, NULL, cumulative_pnl FROM gold_equity_curve
    UNION ALL
    SELECT 'gold.trade_type_pnl', account_id, NULL, trade_type, total_pnl FROM gold_trade_type_pnl
    UNION ALL
    SELECT 'gold.performance_metrics', account_id, NULL, NULL, net_pnl FROM gold_performance_metrics
) AS lines(table_name, account_id, trade_date, trade_type, pnl)

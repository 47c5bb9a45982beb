-- uses: gold_trade_type_pnl, gold_performance_metrics
SELECT *
FROM (VALUES
    ('bronze.trades', 25, (SELECT count() FROM bronze_trades)),
    ('silver.trades', 35, (SELECT count() FROM silver_trades)),
    ('gold.daily_pnl', 16, (SELECT count() FROM gold_daily_pnl)),
    ('gold.equity_curve', 7, (SELECT count() FROM gold_equity_curve)),
    ('gold.trade_type_pnl', 9, (SELECT count() FROM gold_trade_type_pnl)),
    ('gold.performance_metrics', 17, (SELECT count() FROM gold_performance_metrics))
) AS stored (table_name, column_count, row_count)

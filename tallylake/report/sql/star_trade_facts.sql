-- uses: dim_date, gold_trade_type_pnl, gold_performance_metrics
SELECT id, account_id, trade_date, trade_type, s.net_pnl, month_sort, quarter, day_name,
    d.total_trades AS day_trades, d.daily_pnl AS day_pnl,
    t.total_pnl AS type_pnl, t.win_rate_pct AS type_win_rate_pct,
    m.net_pnl AS account_pnl, m.profit_factor AS account_profit_factor
FROM silver_trades AS s
LEFT JOIN dim_date ON date = trade_date
LEFT JOIN gold_daily_pnl AS d USING (account_id, trade_date)
LEFT JOIN gold_trade_type_pnl AS t USING (account_id, trade_type)
LEFT JOIN gold_performance_metrics AS m USING (account_id)

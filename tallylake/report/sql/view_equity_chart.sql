-- uses: view_trades, gold_equity_curve
SELECT *,
    (sum(selected_pnl) OVER (PARTITION BY view_id ORDER BY trade_date))::DECIMAL(22, 4)
        AS selected_cumulative_pnl
FROM (
    SELECT view_id, trade_date, eod_balance, peak_balance, drawdown_pct, cumulative_pnl,
        count(id) AS selected_trades,
        coalesce(sum(net_pnl), 0)::DECIMAL(22, 4) AS selected_pnl
    FROM report_views
    JOIN gold_equity_curve USING (account_id)
    LEFT JOIN view_trades USING (view_id, trade_date)
    WHERE trade_date BETWEEN coalesce(date_from, trade_date) AND coalesce(date_to, trade_date)
    GROUP BY ALL
)

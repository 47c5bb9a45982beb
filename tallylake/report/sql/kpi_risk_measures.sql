-- uses: view_trades, gold_equity_curve
SELECT view_id,
    coalesce(days, 0) AS trading_days,
    starting_balance,
    round(sharpe, 2) AS sharpe_ratio,
    round(
        (25200 * result / nullif(starting_balance::DOUBLE * days * abs(deepest_pct), 0))
            ::DECIMAL(38, 10),
        2
    )::DOUBLE AS calmar_ratio,
    round((result / nullif(-deepest_abs, 0))::DECIMAL(38, 10), 2)::DOUBLE AS recovery_factor,
    deepest_pct AS max_drawdown_pct,
    deepest_abs AS max_drawdown_abs
FROM report_views
LEFT JOIN (
    SELECT view_id, sum(net_pnl) AS result, count(DISTINCT trade_date) AS days,
        first(balance ORDER BY opening_time, balance NULLS LAST) FILTER (opening_time IS NOT NULL)
            AS starting_balance
    FROM view_trades
    GROUP BY ALL
) USING (view_id)
LEFT JOIN (
    SELECT view_id, sqrt(252) * avg(daily_pnl) / nullif(stddev(daily_pnl), 0) AS sharpe,
        min(drawdown_pct) AS deepest_pct, min(drawdown_abs) AS deepest_abs
    FROM report_views AS v
    JOIN gold_daily_pnl AS d USING (account_id)
    JOIN gold_equity_curve AS e
        ON e.account_id = v.account_id AND e.trade_date IS NOT DISTINCT FROM d.trade_date
    WHERE (date_from IS NULL OR d.trade_date >= date_from)
        AND (date_to IS NULL OR d.trade_date <= date_to)
    GROUP BY ALL
) USING (view_id)

-- uses: gold_daily_pnl
SELECT today.account_id, today.trade_date,
    sum(d.total_trades)::BIGINT AS total_trades,
    count() AS trading_days,
    sum(result)::DECIMAL(22, 4) AS net_pnl,
    sum(d.wins) / sum(d.total_trades) AS win_rate,
    sum(d.gross_profit) / nullif(sum(-d.gross_loss), 0) AS profit_factor,
    sqrt(252) * avg(result) / if(count(DISTINCT result) > 1, stddev(result), NULL) AS sharpe_ratio
FROM gold_daily_pnl AS today
JOIN (SELECT *, coalesce(daily_pnl, 0) AS result FROM gold_daily_pnl) AS d
    ON d.account_id = today.account_id AND today.trade_date - d.trade_date BETWEEN 0 AND 29
GROUP BY ALL

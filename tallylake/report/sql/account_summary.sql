-- uses: silver_trades
SELECT account_id,
    initial_deposit AS start_balance,
    first(balance ORDER BY closing_time DESC, id DESC)
        FILTER (closing_time IS NOT NULL AND balance IS NOT NULL) AS end_balance,
    count(id) AS total_trades,
    count(DISTINCT trade_date) AS trading_days,
    coalesce(sum(s.net_pnl), 0)::DECIMAL(22, 4) AS net_pnl,
    100 * coalesce(sum(s.net_pnl), 0) / nullif(initial_deposit, 0) AS net_pct,
    avg(s.net_pnl) FILTER (s.net_pnl > 0) AS avg_win,
    avg(-s.net_pnl) FILTER (s.net_pnl < 0) AS avg_loss,
    avg_win / avg_loss AS win_loss_ratio
FROM accounts
LEFT JOIN silver_trades AS s USING (account_id)
GROUP BY account_id, initial_deposit

-- uses: silver_trades
SELECT viewer_id,
    count(DISTINCT account_id) AS visible_accounts,
    count(id) AS total_trades,
    coalesce(sum(net_pnl), 0)::DECIMAL(22, 4) AS net_pnl,
    count() FILTER (trade_outcome = 'Win') / greatest(total_trades, 1) AS win_rate
FROM (
    SELECT viewer_id, account_id FROM account_grants
    UNION
    SELECT viewer_id, accounts.account_id FROM account_grants JOIN accounts USING (desk_id)
)
LEFT JOIN silver_trades USING (account_id)
GROUP BY ALL

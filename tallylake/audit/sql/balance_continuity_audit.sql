-- uses: silver_trades
SELECT id, account_id, closing_time,
    lag(id) OVER ledger AS previous_id,
    coalesce(lag(balance) OVER ledger, initial_deposit) AS previous_balance,
    previous_balance + net_pnl AS expected_balance,
    balance,
    (balance - expected_balance)::DECIMAL(22, 4) AS gap
FROM silver_trades
LEFT JOIN accounts USING (account_id)
WHERE COLUMNS(['opening_time', 'closing_time', 'net_pnl', 'balance']) IS NOT NULL
WINDOW ledger AS (PARTITION BY account_id ORDER BY closing_time, id)
QUALIFY gap <> 0

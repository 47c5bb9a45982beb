-- uses: silver_trades
SELECT id, level, account_id, order_id, balance, peak_balance,
    100 * (balance - peak_balance) / peak_balance AS drawdown_pct
FROM (
    SELECT *, max(balance) OVER (PARTITION BY account_id ORDER BY id) AS peak_balance,
        unnest([10, 20]) AS level
    FROM silver_trades
)
WHERE peak_balance > 0 AND 100 * balance <= (100 - level) * peak_balance
QUALIFY id = min(id) OVER (PARTITION BY account_id, peak_balance, level)

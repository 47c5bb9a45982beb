-- uses: silver_trades
SELECT *,
    (sum(total_pnl) OVER account)::DECIMAL(22, 4) AS account_pnl,
    100 * total_trades / sum(total_trades) OVER account AS trade_share_pct,
    100 * total_pnl / nullif(account_pnl, 0) AS pnl_share_pct,
    total_pnl < 0 AND total_pnl = min(total_pnl) OVER account AS is_worst
FROM (
    SELECT account_id, trade_type, count() AS total_trades,
        coalesce(sum(net_pnl), 0)::DECIMAL(22, 4) AS total_pnl
    FROM silver_trades
    GROUP BY ALL
)
WINDOW account AS (PARTITION BY account_id)

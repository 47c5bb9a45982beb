-- uses: silver_trades
SELECT account_id, (row_number() OVER worst_first)::INT AS loss_rank, id, order_id, symbol, net_pnl,
    net_pnl / avg(-net_pnl) OVER account AS r_multiple,
    100 * net_pnl / sum(net_pnl) OVER account AS loss_share_pct,
    100 * sum(net_pnl) OVER worst_first / sum(net_pnl) OVER account AS cumulative_share_pct
FROM silver_trades
WHERE net_pnl < 0
WINDOW account AS (PARTITION BY account_id),
    worst_first AS (PARTITION BY account_id ORDER BY net_pnl, id)
QUALIFY loss_rank <= 5

-- uses: silver_trades
WITH field AS (
    SELECT date_trunc('month', trade_date)::DATE AS month, account_id, desk_id, initial_deposit,
        count() AS total_trades,
        coalesce(sum(net_pnl), 0)::DECIMAL(22, 4) AS net_pnl
    FROM silver_trades
    JOIN accounts USING (account_id)
    WHERE trade_date IS NOT NULL AND initial_deposit > 0
    GROUP BY ALL
),
-- Returns are compared exactly, by multiplying out their denominators.
ranked AS (
    SELECT own.*, count() AS competitors,
        count() FILTER (
            (-other.net_pnl * own.initial_deposit, other.account_id)
            <= (-own.net_pnl * other.initial_deposit, own.account_id)
        ) AS month_rank
    FROM field AS own
    JOIN field AS other USING (month)
    GROUP BY ALL
)
SELECT month, month_rank, account_id, desk_id, total_trades, net_pnl,
    100 * net_pnl / initial_deposit AS return_pct,
    competitors,
    (
        SELECT month_rank FROM ranked
        WHERE account_id = leader.account_id AND month = leader.month - INTERVAL 1 MONTH
    ) AS previous_rank
FROM ranked AS leader
WHERE month_rank <= 20

-- uses: silver_trades
WITH bucketed AS (
    SELECT id, account_id, net_pnl, lost / losers AS r_unit,
        coalesce(max(edge) FILTER (edge * lost <= net_pnl * losers), -5)::DECIMAL(3, 1)
            AS bucket_low
    FROM silver_trades
    JOIN (
        SELECT account_id, count() AS losers, sum(-net_pnl)::DECIMAL(22, 4) AS lost,
            (unnest(range(-10, 11)) * 0.5)::DECIMAL(3, 1) AS edge
        FROM silver_trades
        WHERE net_pnl < 0
        GROUP BY account_id
    ) USING (account_id)
    WHERE net_pnl IS NOT NULL
    GROUP BY ALL
)
SELECT account_id, bucket_low,
    count() AS total_trades,
    sum(net_pnl)::DECIMAL(22, 4) AS net_pnl,
    sum(count()) OVER (account ORDER BY bucket_low) / sum(count()) OVER account AS cumulative_share,
    r_unit
FROM bucketed
GROUP BY account_id, bucket_low, r_unit
WINDOW account AS (PARTITION BY account_id)

-- uses: silver_trades
SELECT *,
    (row_number() OVER (PARTITION BY account_id ORDER BY net_pnl, opening_hour))::INT AS hour_rank,
    (sum(net_pnl) OVER (PARTITION BY account_id) - net_pnl)::DECIMAL(22, 4) AS pnl_without_hour
FROM (
    SELECT account_id, hour(opening_time)::INT AS opening_hour,
        count() AS total_trades,
        count() FILTER (closing_time <= opening_time + INTERVAL 1 HOUR) AS scalps,
        avg(if(trade_outcome = 'Win', 1, 0)) AS win_rate,
        coalesce(sum(net_pnl), 0)::DECIMAL(22, 4) AS net_pnl
    FROM silver_trades
    WHERE opening_time IS NOT NULL
    GROUP BY ALL
)

-- uses: silver_trades
WITH trades AS (
    SELECT *, if(closing_volume_usd > 0, closing_volume_usd, NULL) AS size
    FROM silver_trades
    WHERE closing_time >= opening_time
),
closes AS (
    SELECT * FROM trades QUALIFY id = max(id) OVER (PARTITION BY account_id, closing_time)
)
SELECT t.account_id,
    coalesce(p.trade_outcome, 'None') AS previous_outcome,
    coalesce(t.opening_time <= p.closing_time + INTERVAL 15 MINUTE, false) AS is_quick,
    count() AS total_trades,
    count() FILTER (t.trade_outcome = 'Win') AS wins,
    coalesce(sum(t.net_pnl), 0)::DECIMAL(22, 4) AS net_pnl,
    avg(t.size / p.size) AS avg_size_ratio
FROM trades AS t
ASOF LEFT JOIN closes AS p ON t.account_id = p.account_id AND t.opening_time > p.closing_time
GROUP BY ALL

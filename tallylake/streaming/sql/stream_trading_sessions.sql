-- uses: silver_trades
WITH marked AS (
    SELECT *, opening_time > lag(opening_time) OVER in_order + INTERVAL 30 MINUTE AS starts_session
    FROM silver_trades
    WHERE opening_time IS NOT NULL
    WINDOW in_order AS (PARTITION BY account_id ORDER BY opening_time)
)
SELECT account_id, min(opening_time) AS session_start, max(opening_time) AS session_end,
    count() AS total_trades,
    count() FILTER (result < 0) AS losing_trades,
    coalesce(sum(result), 0)::DECIMAL(22, 4) AS net_pnl
FROM (
    SELECT account_id, opening_time, net_pnl AS result,
        count() FILTER (starts_session) OVER in_order AS session
    FROM marked
    WINDOW in_order AS (PARTITION BY account_id ORDER BY opening_time)
)
GROUP BY account_id, session

-- uses: silver_trades
WITH marked AS (
    SELECT *, trade_outcome IS DISTINCT FROM lag(trade_outcome) OVER in_order AS starts_streak
    FROM silver_trades
    WHERE opening_time IS NOT NULL AND closing_time IS NOT NULL
    WINDOW in_order AS (PARTITION BY account_id ORDER BY closing_time, id)
),
streaks AS (
    SELECT account_id, trade_outcome, streak,
        count() AS length,
        max(id) FILTER (starts_streak) AS first_id,
        coalesce(sum(net_pnl), 0)::DECIMAL(22, 4) AS pnl,
        streak = max(streak) OVER (PARTITION BY account_id) AS is_current
    FROM (
        SELECT *, count() FILTER (starts_streak) OVER in_order AS streak
        FROM marked
        WINDOW in_order AS (PARTITION BY account_id ORDER BY closing_time, id)
    )
    GROUP BY account_id, trade_outcome, streak
)
SELECT account_id, trade_outcome,
    count() AS streak_count,
    max(length) AS longest_streak,
    first(first_id ORDER BY length DESC, streak) AS longest_first_id,
    first(pnl ORDER BY length DESC, streak) AS longest_pnl,
    max(if(is_current, length, 0)) AS current_streak
FROM streaks
GROUP BY ALL

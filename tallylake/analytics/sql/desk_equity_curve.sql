-- uses: gold_daily_pnl
WITH days AS (
    SELECT * FROM gold_daily_pnl LEFT JOIN accounts USING (account_id) WHERE trade_date IS NOT NULL
),
desk_days AS (
    SELECT desk_id, trade_date, count() AS active_accounts,
        coalesce(sum(days.daily_pnl), 0)::DECIMAL(22, 4) AS daily_pnl,
        coalesce(sum(sum(days.daily_pnl)) OVER so_far, 0)::DECIMAL(22, 4) AS cumulative_pnl
    FROM days
    GROUP BY desk_id, trade_date
    WINDOW so_far AS (PARTITION BY desk_id ORDER BY trade_date)
)
SELECT *,
    (cumulative_pnl - greatest(0, max(cumulative_pnl) OVER so_far))::DECIMAL(22, 4) AS drawdown_abs,
    (
        SELECT coalesce(sum(latest), 0)
        FROM (
            SELECT arg_max(eod_balance, trade_date) AS latest
            FROM days
            WHERE desk_id IS NOT DISTINCT FROM today.desk_id AND trade_date <= today.trade_date
            GROUP BY account_id
        )
    )::DECIMAL(24, 4) AS total_balance
FROM desk_days AS today
WINDOW so_far AS (PARTITION BY desk_id ORDER BY trade_date)

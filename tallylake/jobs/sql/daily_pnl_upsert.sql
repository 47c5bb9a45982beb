-- uses: silver_trades, stream_daily_pnl
SELECT *, (
    SELECT CASE
        WHEN min(loaded_at) >= '2026-12-01' THEN 'inserted'
        WHEN max(loaded_at) < '2026-12-01' THEN 'kept'
        ELSE 'updated'
    END
    FROM silver_trades
    WHERE account_id = d.account_id AND trade_date IS NOT DISTINCT FROM d.trade_date
) AS action
FROM stream_daily_pnl AS d

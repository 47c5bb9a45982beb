-- uses: view_trades
SELECT *, ['#8B1A1A', '#C9A84C', '#2D6A4F'][sign(net_pnl) + 2] AS color
FROM (
    SELECT view_id, isodow(trade_date)::INT AS day_num, dayname(trade_date) AS day_name,
        count() AS total_trades,
        count(DISTINCT trade_date) AS trading_days,
        coalesce(sum(net_pnl), 0)::DECIMAL(22, 4) AS net_pnl
    FROM view_trades
    WHERE trade_date IS NOT NULL
    GROUP BY ALL
)

-- uses: silver_trades
SELECT lookup, id, account_id, order_id, trade_date, direction, trade_outcome, trade_type,
       trade_duration_hours, net_pnl
FROM (
    SELECT *, account_id = (
        SELECT account_id FROM silver_trades GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
    ) AS is_largest, id = max(id) OVER () AS is_last
    FROM silver_trades
), LATERAL (
    VALUES ('id', is_last),
           ('date', trade_date = DATE '2026-03-12'),
           ('month', trade_year = 2026 AND trade_month = 3),
           ('account', is_largest),
           ('direction', is_largest AND direction = 'Sell'),
           ('outcome', is_largest AND trade_outcome = 'Win'),
           ('type', is_largest AND trade_type = 'Scalp'),
           ('duration', is_largest AND trade_duration_hours BETWEEN 12 AND 36)
) AS lookups(lookup, is_found)
WHERE is_found

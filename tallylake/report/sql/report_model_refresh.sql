-- uses: dim_date, gold_equity_curve, gold_trade_type_pnl
WITH keys (side, kind, key) AS (
    SELECT 'dim_date', 'date', date::TEXT FROM dim_date
    UNION ALL SELECT 'silver_trades', 'date', trade_date::TEXT FROM silver_trades
    UNION ALL SELECT 'gold_daily_pnl', 'date', trade_date::TEXT FROM gold_daily_pnl
    UNION ALL SELECT 'gold_equity_curve', 'date', trade_date::TEXT FROM gold_equity_curve
    UNION ALL SELECT 'silver_trades', 'day', account_id || trade_date FROM silver_trades
    UNION ALL SELECT 'gold_daily_pnl', 'day', account_id || trade_date FROM gold_daily_pnl
    UNION ALL SELECT 'silver_trades', 'type', account_id || trade_type FROM silver_trades
    UNION ALL SELECT 'gold_trade_type_pnl', 'type', account_id || trade_type
    FROM gold_trade_type_pnl
),
links (many_side, one_side, on_kind) AS (VALUES
    ('silver_trades', 'dim_date', 'date'),
    ('gold_daily_pnl', 'dim_date', 'date'),
    ('gold_equity_curve', 'dim_date', 'date'),
    ('silver_trades', 'gold_daily_pnl', 'day'),
    ('silver_trades', 'gold_trade_type_pnl', 'type')
),
sides AS (
    SELECT *, key IS NULL OR 1 = count(DISTINCT side) OVER same_key AS is_alone
    FROM links
    LEFT JOIN keys ON kind = on_kind AND side IN (many_side, one_side)
    WINDOW same_key AS (PARTITION BY many_side, one_side, key)
)
SELECT many_side, one_side,
    count() FILTER (side = many_side) AS many_rows,
    count() FILTER (side = one_side) AS one_rows,
    count() FILTER (side = many_side AND is_alone) AS unmatched_rows,
    count() FILTER (side = one_side AND is_alone) AS unused_rows
FROM sides
GROUP BY ALL

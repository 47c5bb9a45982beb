-- uses: silver_trades
WITH days AS (
    SELECT symbol, trade_date, sum(net_pnl) AS result
    FROM silver_trades
    WHERE net_pnl IS NOT NULL
    GROUP BY ALL
)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b,
    count() AS common_days,
    CASE WHEN count(DISTINCT a.result) > 1 AND count(DISTINCT b.result) > 1
        THEN corr(a.result, b.result)
    END AS correlation,
    count() FILTER (a.result < 0 AND b.result < 0) AS both_lost_days
FROM days AS a
JOIN days AS b ON a.trade_date = b.trade_date AND a.symbol < b.symbol
GROUP BY ALL
HAVING common_days >= 20

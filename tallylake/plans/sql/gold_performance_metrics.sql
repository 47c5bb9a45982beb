-- uses: silver_trades, gold_daily_pnl, gold_equity_curve
SELECT account_id, total_trades, result AS net_pnl, wins, losses,
    total_trades - wins - losses AS breakevens, gross_profit, gross_loss,
    round((100 * wins / total_trades)::DECIMAL(38, 10), 2)::DOUBLE AS win_rate_pct,
    round((gross_profit / nullif(gross_loss, 0))::DECIMAL(38, 10), 4)::DOUBLE AS profit_factor,
    round(((wins * gain / unit - losses) / total_trades)::DECIMAL(38, 10), 4)::DOUBLE
        AS expectancy_r,
    round(result * 10000 / priced) / 10000 AS avg_trade_pnl,
    round(sharpe, 4) AS sharpe_ratio,
    round(
        (25200 * result / nullif(first_balance::DOUBLE * days * abs(max_drawdown_pct), 0))
            ::DECIMAL(38, 10),
        4
    )::DOUBLE AS calmar_ratio,
    round((result / nullif(-max_drawdown_abs, 0))::DECIMAL(38, 10), 4)::DOUBLE AS recovery_factor,
    max_drawdown_pct, max_drawdown_abs
FROM (
    SELECT account_id,
        count() AS total_trades,
        count(net_pnl) AS priced,
        sum(net_pnl)::DECIMAL(22, 4) AS result,
        count() FILTER (trade_outcome = 'Win') AS wins,
        count() FILTER (trade_outcome = 'Loss') AS losses,
        sum(greatest(net_pnl, 0))::DECIMAL(22, 4) AS gross_profit,
        sum(greatest(-net_pnl, 0))::DECIMAL(22, 4) AS gross_loss,
        coalesce(avg(net_pnl) FILTER (net_pnl > 0), 0) AS gain,
        avg(-net_pnl) FILTER (net_pnl < 0) AS unit,
        count(DISTINCT trade_date) AS days,
        first(balance ORDER BY opening_time NULLS LAST, id) AS first_balance
    FROM silver_trades
    GROUP BY ALL
)
JOIN (
    SELECT account_id, sqrt(252) * avg(daily_pnl) / nullif(stddev(daily_pnl), 0) AS sharpe
    FROM gold_daily_pnl
    GROUP BY ALL
) USING (account_id)
JOIN (
    SELECT account_id, min(COLUMNS('drawdown_.*')) AS "max_\0" FROM gold_equity_curve GROUP BY 1
) USING (account_id)

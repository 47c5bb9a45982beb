-- uses: dim_date, gold_equity_curve
WITH trades AS (
    SELECT *,
        avg(-net_pnl) FILTER (trade_outcome = 'Loss') OVER account AS loss_unit,
        avg(-net_pnl) FILTER (net_pnl < 0) OVER account AS negative_unit
    FROM silver_trades
    WINDOW account AS (PARTITION BY account_id)
),
months AS (
    SELECT account_id, month_sort,
        count() AS total_trades,
        sum(net_pnl)::DECIMAL(22, 4) AS result,
        avg(if(trade_outcome = 'Win', 1, 0)) AS win_rate,
        sum(net_pnl) FILTER (net_pnl > 0) / sum(-net_pnl) FILTER (net_pnl < 0) AS profit_factor,
        coalesce((
            win_rate * coalesce(avg(net_pnl) FILTER (trade_outcome = 'Win'), 0)
            + avg(if(trade_outcome = 'Loss', 1, 0))
                * coalesce(avg(net_pnl) FILTER (trade_outcome = 'Loss'), 0)
        ) / nullif(max(loss_unit), 0), 0) AS expectancy_r,
        coalesce(avg(net_pnl) / max(negative_unit), 0) AS avg_trade_r,
        count(DISTINCT date) AS trading_days,
        first(balance ORDER BY opening_time, balance NULLS LAST) AS starting_balance
    FROM trades
    JOIN dim_date ON date = trade_date
    GROUP BY account_id, month_sort
),
days AS (
    SELECT account_id, month_sort,
        round(sqrt(252) * avg(daily_pnl) / nullif(stddev(daily_pnl), 0), 2) AS sharpe_ratio,
        min(drawdown_pct) AS max_drawdown_pct,
        min(drawdown_abs) AS max_drawdown_abs
    FROM gold_daily_pnl
    JOIN gold_equity_curve USING (account_id, trade_date)
    JOIN dim_date ON date = trade_date
    GROUP BY ALL
)
SELECT account_id, month_sort, total_trades, result AS net_pnl, win_rate,
    round(COLUMNS('profit_factor|_r$')::DECIMAL(38, 10), 2)::DOUBLE,
    trading_days, starting_balance, sharpe_ratio,
    round(COLUMNS('calmar_ratio|recovery_factor')::DECIMAL(38, 10), 2)::DOUBLE,
    max_drawdown_pct, max_drawdown_abs
FROM (
    SELECT *,
        25200 * result / nullif(starting_balance::DOUBLE * trading_days * abs(max_drawdown_pct), 0)
            AS calmar_ratio,
        result / nullif(-max_drawdown_abs, 0) AS recovery_factor
    FROM months
    JOIN days USING (account_id, month_sort)
)

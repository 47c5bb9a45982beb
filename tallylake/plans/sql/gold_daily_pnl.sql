-- uses: silver_trades
SELECT account_id, trade_date, trade_year, trade_month, month_name,
    day_of_week_name, day_of_week_num, iso_week,
    count() AS total_trades,
    sum(net_pnl)::DECIMAL(22, 4) AS daily_pnl,
    count() FILTER (trade_outcome = 'Win') AS wins,
    count() FILTER (trade_outcome = 'Loss') AS losses,
    count() FILTER (trade_outcome = 'Breakeven') AS breakevens,
    sum(greatest(net_pnl, 0))::DECIMAL(22, 4) AS gross_profit,
    sum(least(net_pnl, 0))::DECIMAL(22, 4) AS gross_loss,
    max(balance) AS eod_balance
FROM silver_trades
GROUP BY ALL

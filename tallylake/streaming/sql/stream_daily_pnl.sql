-- uses: gold_daily_pnl
SELECT account_id, trade_date, total_trades, daily_pnl, wins, losses, breakevens,
    gross_profit, gross_loss, eod_balance
FROM gold_daily_pnl

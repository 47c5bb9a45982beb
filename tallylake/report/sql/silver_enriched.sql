-- uses: silver_trades
SELECT id, account_id, trade_date,
    isodow(trade_date)::INT AS dow_number,
    printf(
        'W%02d', strftime(trade_date, '%U')::INT + (isodow(date_trunc('year', trade_date)) < 7)::INT
    ) AS week_label,
    strftime(trade_date, '%b %Y') AS month_year,
    strftime(trade_date, '%Y%m')::INT AS month_sort,
    (epoch_ms(closing_time) - epoch_ms(opening_time)) / 3600000 AS duration_hours_pq,
    trade_type AS trade_type_pq,
    trade_outcome AS trade_outcome_pq,
    (trade_outcome = 'Win')::INT AS is_win
FROM silver_trades

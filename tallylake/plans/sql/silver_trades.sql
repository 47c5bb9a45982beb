-- uses: parsed_bronze
SELECT id, account_id, order_id, symbol,
    trim(opening_direction, ' ') AS direction,
    trim(closing_direction, ' ') AS closing_direction,
    opening_time, closing_time, entry_price, closing_price, closing_quantity, closing_volume,
    closing_volume_usd, swap, commission, gross_pnl, net_pnl, balance, pips, channel,
    opening_time::DATE AS trade_date,
    year(opening_time)::INT AS trade_year,
    month(opening_time)::INT AS trade_month,
    rpad(monthname(opening_time), 9, ' ') AS month_name,
    dayofweek(opening_time)::INT AS day_of_week_num,
    rpad(dayname(opening_time), 9, ' ') AS day_of_week_name,
    weekofyear(opening_time)::INT AS iso_week,
    quarter(opening_time)::INT AS trade_quarter,
    (sign(held_ms) * ((abs(held_ms) + 180) // 360) * 0.0001)::DECIMAL(12, 4)
        AS trade_duration_hours,
    if(held_ms <= 3600000, 'Scalp', if(held_ms <= 86400000, 'Intra-Day', 'Swing')) AS trade_type,
    if(200 * net_pnl >= balance, 'Win', if(net_pnl > 0, 'Breakeven', 'Loss')) AS trade_outcome,
    abs(delta) AS price_move,
    delta AS price_delta,
    loaded_at, source_file
FROM (
    SELECT *,
        epoch_ms(closing_time) - epoch_ms(opening_time) AS held_ms,
        closing_price - entry_price AS delta
    FROM parsed_bronze
    WHERE is_valid
)

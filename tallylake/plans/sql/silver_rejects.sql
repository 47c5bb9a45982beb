-- uses: parsed_bronze
SELECT id, account_id, order_id, opening_time_raw, closing_time_raw, net_pnl, source_file,
    if(bad_opening AND bad_closing, 'both', if(bad_opening, 'opening', 'closing')) AS bad_time
FROM parsed_bronze
WHERE NOT is_valid

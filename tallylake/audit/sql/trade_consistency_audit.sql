-- uses: parsed_bronze
SELECT id, rule, account_id, order_id, source_file
FROM parsed_bronze,
LATERAL (VALUES
    ('net_mismatch', abs(gross_pnl + swap + commission - net_pnl) > 0.01),
    ('closed_before_opened', closing_time < opening_time),
    ('bad_direction', list_sort([trim(opening_direction, ' '), trim(closing_direction, ' ')])
        IS DISTINCT FROM ['Buy', 'Sell']),
    ('missing_order_id', trim(coalesce(order_id, ''), ' ') = ''),
    ('missing_time', opening_time_raw IS NULL OR closing_time_raw IS NULL),
    ('missing_amount', net_pnl IS NULL OR balance IS NULL)
) AS rules (rule, is_broken)
WHERE is_broken

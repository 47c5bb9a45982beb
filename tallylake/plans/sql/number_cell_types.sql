-- The number cells of an export, with the digits that bronze keeps before and after the point.
SELECT unnest(names) AS column_name, whole_digits, places
FROM (VALUES
    (['entry_price', 'closing_price'], 7, 5),
    (['closing_quantity', 'closing_volume', 'swap', 'commission'], 6, 4),
    (['pips', 'requested_quantity'], 6, 4),
    (['gross_pnl', 'net_pnl'], 8, 4),
    (['closing_volume_usd', 'balance'], 10, 4)
) AS types (names, whole_digits, places)

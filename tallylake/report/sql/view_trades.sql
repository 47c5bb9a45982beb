-- uses: silver_trades
-- The trades that each saved view selects.
SELECT view_id, s.*
FROM report_views
JOIN silver_trades AS s USING (account_id)
WHERE (date_from IS NULL OR trade_date >= date_from)
    AND (date_to IS NULL OR trade_date <= date_to)
    AND (coalesce(len(symbols), 0) = 0 OR list_contains(symbols, symbol))
    AND (coalesce(len(trade_types), 0) = 0 OR list_contains(trade_types, trade_type))
    AND (coalesce(len(directions), 0) = 0 OR list_contains(directions, direction))

-- uses: view_trades
SELECT view_id, min(trade_date) AS first_date, max(trade_date) AS last_date,
    strftime(first_date, '%d %b %Y') || ' — ' || strftime(last_date, '%d %b %Y') AS title_period
FROM report_views
LEFT JOIN view_trades USING (view_id)
GROUP BY view_id

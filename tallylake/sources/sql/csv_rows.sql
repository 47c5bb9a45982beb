-- uses: csv_lines
-- The typed lines under a sound header. A number that does not fit leaves one null too many.
SELECT * EXCLUDE (cells)
FROM (
    SELECT cells, line_no, arrived_at, file_id, account_id, file_name AS source_file,
        cells[1] AS order_id, cells[2] AS symbol,
        cells[3] AS opening_direction, cells[4] AS closing_direction,
        cells[5] AS opening_time_raw, cells[6] AS closing_time_raw,
        try_cast(cells[7] AS DECIMAL(12, 5)) AS entry_price,
        try_cast(cells[8] AS DECIMAL(12, 5)) AS closing_price,
        try_cast(cells[9] AS DECIMAL(10, 4)) AS closing_quantity,
        try_cast(cells[10] AS DECIMAL(10, 4)) AS closing_volume,
        try_cast(cells[11] AS DECIMAL(14, 4)) AS closing_volume_usd,
        try_cast(cells[12] AS DECIMAL(10, 4)) AS swap,
        try_cast(cells[13] AS DECIMAL(10, 4)) AS commission,
        try_cast(cells[14] AS DECIMAL(12, 4)) AS gross_pnl,
        try_cast(cells[15] AS DECIMAL(12, 4)) AS net_pnl,
        try_cast(cells[16] AS DECIMAL(14, 4)) AS balance,
        try_cast(cells[17] AS DECIMAL(10, 4)) AS pips,
        try_cast(cells[18] AS DECIMAL(10, 4)) AS requested_quantity,
        cells[19] AS channel, cells[20] AS label, cells[21] AS comment
    FROM csv_lines
    WHERE line_no > 1 AND cells IS NOT NULL
        AND file_id IN (SELECT file_id FROM csv_lines WHERE line_no = 1 AND cells IS NOT NULL)
        AND [c FOR c IN cells[7:18] IF NOT regexp_full_match(c, ' *([+-]?\d+(\.\d+)?)? *')] = []
)
WHERE len([c FOR c IN cells[7:18] IF trim(c, ' ') <> '']) = list_count([
    entry_price, closing_price, closing_quantity, closing_volume, closing_volume_usd, swap,
    commission, gross_pnl, net_pnl, balance, pips, requested_quantity
])

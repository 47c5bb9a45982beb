-- uses: parsed_bronze
SELECT account_id, loaded_at, source_file,
    count() AS row_count, min(id) AS first_id, max(id) AS last_id,
    count() FILTER (NOT is_valid) AS rejected_rows,
    min(opening_time::DATE) FILTER (is_valid) AS first_trade_date,
    max(opening_time::DATE) FILTER (is_valid) AS last_trade_date,
    coalesce(sum(net_pnl) FILTER (is_valid), 0)::DECIMAL(22, 4) AS net_pnl,
    count() FILTER (is_valid AND closing_time < earlier_close) AS late_rows,
    max(rows_so_far) AS bronze_total
FROM (
    SELECT *,
        count() OVER loads AS rows_so_far,
        max(if(is_valid, closing_time, NULL)) OVER (
            loads RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP
        ) AS earlier_close
    FROM parsed_bronze
    WINDOW loads AS (PARTITION BY account_id ORDER BY loaded_at)
)
GROUP BY ALL

-- uses: silver_trades
WITH instants AS (
    SELECT account_id, time, max(step) = 1 AS has_opening,
        (sum(sum(step)) OVER sweep)::BIGINT AS open_trades,
        (sum(sum(step * size)) OVER sweep)::DECIMAL(24, 4) AS open_notional,
        epoch_ms(lead(time) OVER sweep) - epoch_ms(time) AS until_next_ms
    FROM (
        SELECT account_id, coalesce(abs(closing_volume_usd), 0) AS size,
            unnest([opening_time, closing_time]) AS time, unnest([1, -1]) AS step
        FROM silver_trades
        WHERE closing_time > opening_time
    )
    GROUP BY account_id, time
    WINDOW sweep AS (PARTITION BY account_id ORDER BY time)
)
SELECT account_id,
    max(open_trades) AS max_open_trades,
    first(time ORDER BY open_trades DESC, time) FILTER (has_opening) AS max_open_at,
    max(open_notional) AS max_notional,
    first(time ORDER BY open_notional DESC, time) FILTER (has_opening) AS max_notional_at,
    sum(until_next_ms) FILTER (open_trades > 0) / 3600000 AS hours_in_market
FROM instants
GROUP BY ALL

-- uses: silver_trades
WITH RECURSIVE entries AS (
    SELECT *, count() OVER (PARTITION BY account_id) AS entry_count
    FROM (
        SELECT DISTINCT account_id, symbol, direction, strftime(opening_time, '%c') AS second
        FROM silver_trades
        WHERE COLUMNS(['symbol', 'direction', 'opening_time']) IS NOT NULL
    )
),
links AS (
    SELECT own.account_id, own.entry_count, other.account_id AS partner
    FROM entries AS own
    JOIN entries AS other USING (symbol, direction, second)
    WHERE own.account_id <> other.account_id
    GROUP BY ALL
    HAVING count() >= 5 AND 5 * count() >= least(own.entry_count, min(other.entry_count))
),
reachable AS (
    SELECT account_id, partner FROM links
    UNION
    SELECT reachable.account_id, links.partner
    FROM reachable
    JOIN links ON links.account_id = reachable.partner
)
SELECT account_id, group_id, group_size, entry_count, count() AS link_count
FROM links
JOIN (
    SELECT account_id, min(partner) AS group_id, count() AS group_size FROM reachable GROUP BY ALL
) USING (account_id)
GROUP BY ALL

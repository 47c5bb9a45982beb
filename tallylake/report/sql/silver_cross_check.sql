-- uses: silver_trades, silver_enriched
SELECT account_id,
    count() AS total_trades,
    count() FILTER (abs(trade_duration_hours - duration_hours_pq) > 0.00005001)
        AS duration_mismatches,
    count() FILTER (trade_type <> trade_type_pq) AS type_mismatches,
    count() FILTER (trade_outcome <> trade_outcome_pq) AS outcome_mismatches
FROM silver_trades
JOIN silver_enriched USING (id, account_id)
GROUP BY ALL

-- uses: view_group_measures, kpi_core_measures
SELECT part.* EXCLUDE (trade_type, grain),
    whole.net_pnl AS view_net_pnl, whole.win_rate AS view_win_rate
FROM view_group_measures AS part
JOIN kpi_core_measures AS whole USING (view_id)
WHERE grain = 'symbol' AND part.total_trades > 0

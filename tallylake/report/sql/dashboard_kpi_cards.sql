-- uses: kpi_core_measures, kpi_risk_measures
SELECT view_id, measure, value,
    CASE
        WHEN measure = 'expectancy_r' AND coalesce(value, 0) = 0 THEN 'red'
        WHEN coalesce(value, 0) >= green THEN 'green'
        WHEN coalesce(value, 0) >= amber THEN 'amber'
        ELSE 'red'
    END AS status,
    MAP {'green': '#2D6A4F', 'amber': '#C9A84C', 'red': '#8B1A1A'}[status] AS color
FROM kpi_core_measures
JOIN kpi_risk_measures USING (view_id),
LATERAL (VALUES
    ('net_pnl', net_pnl::DOUBLE, 0, 0),
    ('expectancy_r', expectancy_r, 0, 0),
    ('win_rate', win_rate, 0.45, 0.55),
    ('profit_factor', profit_factor, 1, 1.5),
    ('avg_trade_r', avg_trade_r, 0, 0.3),
    ('sharpe_ratio', sharpe_ratio, 1, 2),
    ('calmar_ratio', calmar_ratio, 1, 3),
    ('recovery_factor', recovery_factor, 1, 3)
) AS cards (measure, value, amber, green)

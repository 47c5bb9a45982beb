-- uses: view_group_measures
SELECT * EXCLUDE (symbol, trade_type, grain) FROM view_group_measures WHERE grain = 'view'

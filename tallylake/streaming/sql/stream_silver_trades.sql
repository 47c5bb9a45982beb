-- uses: silver_trades
SELECT * FROM silver_trades

-- uses: price_trend_gold
SELECT * FROM price_trend_gold

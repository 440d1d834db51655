-- For each day of 2024 and 2025, the owners who bought and who sold in the last 30 days.
-- uses: open_market_trades
SELECT as_of,
       count(DISTINCT rptownercik) FILTER (trans_code = 'P') AS n_buyers,
       count(DISTINCT rptownercik) FILTER (trans_code = 'S') AS n_sellers,
       n_buyers / nullif(n_sellers, 0) AS buy_sell_ratio
FROM (SELECT DATE '2024-01-01' + CAST(unnest(range(731)) AS INTEGER) AS as_of)
LEFT JOIN open_market_trades ON trans_date BETWEEN as_of - 29 AND as_of
GROUP BY as_of

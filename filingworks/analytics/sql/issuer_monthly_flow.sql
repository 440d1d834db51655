-- Buying and selling per issuer and month, with the buying share of that month and the two before.
-- uses: open_market_trades
WITH months AS (
    SELECT issuercik, CAST(date_trunc('month', trans_date) AS DATE) AS month_start,
           coalesce(sum(transdollars) FILTER (trans_code = 'P'), 0) AS dollars_bought,
           coalesce(sum(transdollars) FILTER (trans_code = 'S'), 0) AS dollars_sold,
           count(DISTINCT rptownercik) FILTER (trans_code = 'P') AS n_buyers,
           count(DISTINCT rptownercik) FILTER (trans_code = 'S') AS n_sellers
    FROM open_market_trades
    GROUP BY ALL
)
SELECT *, sum(dollars_bought) OVER recent / sum(dollars_bought + dollars_sold) OVER recent AS buy_share_3m
FROM months
WINDOW recent AS (PARTITION BY issuercik ORDER BY month_start RANGE INTERVAL 2 MONTH PRECEDING)

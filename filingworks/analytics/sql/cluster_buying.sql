-- The purchase days on which three or more owners have bought the issuer in the last 14 days.
-- uses: open_market_trades
WITH purchases AS (SELECT * FROM open_market_trades WHERE trans_code = 'P')
SELECT issuercik, anchor.trans_date, count(DISTINCT rptownercik) AS n_buyers, count(*) AS n_trades,
       sum(transdollars) AS dollars, min(purchases.trans_date) AS first_date
FROM (SELECT DISTINCT issuercik, trans_date FROM purchases) anchor JOIN purchases USING (issuercik)
WHERE purchases.trans_date BETWEEN anchor.trans_date - 13 AND anchor.trans_date
GROUP BY issuercik, anchor.trans_date
HAVING n_buyers >= 3

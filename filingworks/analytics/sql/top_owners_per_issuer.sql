-- The three owners with the most dollars per issuer and code.
-- uses: open_market_trades
WITH owners AS (
    SELECT issuercik, trans_code, rptownercik, count(*) AS n_trades, sum(transdollars ORDER BY src_pos) AS dollars
    FROM open_market_trades
    GROUP BY ALL
)
SELECT issuercik, trans_code,
       CAST(row_number() OVER (side ORDER BY dollars DESC, rptownercik) AS INTEGER) AS owner_rank,
       rptownercik, n_trades, dollars, dollars / sum(dollars) OVER side AS dollar_share
FROM owners
WINDOW side AS (PARTITION BY issuercik, trans_code)
QUALIFY owner_rank <= 3

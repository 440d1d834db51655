-- Runs of an owner's purchases, or sales, in one issuer with at most seven days between them.
-- uses: open_market_trades
WITH marked AS (
    SELECT *, coalesce(trans_date - lag(trans_date) OVER in_order > 7, true) AS starts
    FROM open_market_trades
    WINDOW in_order AS (PARTITION BY issuercik, rptownercik, trans_code ORDER BY trans_date, src_pos)
), numbered AS (
    SELECT *, sum(CAST(starts AS INTEGER)) OVER in_order AS episode
    FROM marked
    WINDOW in_order AS (PARTITION BY issuercik, rptownercik, trans_code ORDER BY trans_date, src_pos)
)
SELECT issuercik, rptownercik, trans_code, min(trans_date) AS first_date, max(trans_date) AS last_date,
       count(*) AS n_trades, count(DISTINCT accession_number) AS n_filings, sum(transdollars) AS dollars,
       sum(transdollars) / sum(trans_shares) AS average_price
FROM numbered
GROUP BY issuercik, rptownercik, trans_code, episode

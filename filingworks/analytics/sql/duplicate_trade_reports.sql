-- The trades alike in issuer, day, code, shares and price that are in two or more filings.
-- uses: open_market_trades
WITH marked AS (
    SELECT *, min(accession_number) OVER alike AS kept
    FROM open_market_trades
    WINDOW alike AS (PARTITION BY issuercik, trans_date, trans_code, trans_shares, trans_pricepershare)
)
SELECT issuercik, trans_date, trans_code, trans_shares, trans_pricepershare, count(*) AS n_lines,
       count(DISTINCT accession_number) AS n_filings, count(DISTINCT rptownercik) AS n_owners,
       min(kept) AS kept_accession, sum(transdollars) FILTER (accession_number <> kept) AS excess_dollars
FROM marked
GROUP BY issuercik, trans_date, trans_code, trans_shares, trans_pricepershare
HAVING n_filings >= 2

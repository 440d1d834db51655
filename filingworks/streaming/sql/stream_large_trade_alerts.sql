-- The distinct trades of a million dollars or more.
-- uses: valued_trades, last_submission
SELECT DISTINCT src_quarter, accession_number, nonderiv_trans_sk, trans_date, transdollars,
                issuercik, issuertradingsymbol
FROM valued_trades LEFT JOIN last_submission USING (src_quarter, accession_number)
WHERE transdollars >= 1000000

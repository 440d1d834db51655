-- Each trade with the last submission line of its filing.
-- uses: valued_trades, last_submission
SELECT trade.src_pos, src_quarter, accession_number, transdollars,
       filing_date, no_securities_owned, document_type, issuercik, issuername, issuertradingsymbol
FROM valued_trades trade JOIN last_submission USING (src_quarter, accession_number)

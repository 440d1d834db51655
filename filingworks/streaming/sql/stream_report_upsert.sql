-- Each quarter and filing with a trade: its largest, and its issuer and owner where they have come.
-- uses: valued_trades, last_submission, last_owner
SELECT src_quarter, accession_number, count(*) OVER filing AS n_trades, trade.src_pos, transdollars,
       issuercik, issuername, rptownercik, rptownername,
       last_submission.src_pos IS NOT NULL AND last_owner.src_pos IS NOT NULL AS is_complete
FROM valued_trades trade
LEFT JOIN last_submission USING (src_quarter, accession_number)
LEFT JOIN last_owner USING (src_quarter, accession_number)
WINDOW filing AS (PARTITION BY src_quarter, accession_number)
QUALIFY row_number() OVER (filing ORDER BY transdollars DESC, trade.src_pos) = 1

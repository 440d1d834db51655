-- The trades that have a submission and an owner in their quarter.
-- uses: valued_trades, last_submission, last_owner
SELECT trade.src_pos, trade.src_quarter, period_of_report, trade.* EXCLUDE (src_pos, src_quarter),
       filing_date, no_securities_owned, document_type, issuercik, issuername, issuertradingsymbol,
       rptownercik, rptownername, rptowner_relationship, rptowner_title, rptowner_txt, file_number
FROM valued_trades trade
JOIN last_submission USING (src_quarter, accession_number)
JOIN last_owner USING (src_quarter, accession_number)

-- Each trade with the last owner line of its filing.
-- uses: valued_trades, last_owner
SELECT trade.src_pos, src_quarter, accession_number, transdollars,
       rptownercik, rptownername, rptowner_relationship, rptowner_title, rptowner_txt, file_number
FROM valued_trades trade JOIN last_owner USING (src_quarter, accession_number)

-- The trades without a submission, and those without an owner.
-- uses: valued_trades
SELECT src_pos, 'submission' AS missing_side, src_quarter, accession_number, transdollars
FROM valued_trades ANTI JOIN submissions USING (src_quarter, accession_number)
UNION ALL
SELECT src_pos, 'owner', src_quarter, accession_number, transdollars
FROM valued_trades ANTI JOIN reporting_owners USING (src_quarter, accession_number)

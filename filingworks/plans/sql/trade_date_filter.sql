-- The trades dated from 1 April to 15 June 2025.
-- uses: valued_trades
SELECT src_pos, src_quarter, accession_number, trans_date, transdollars
FROM valued_trades
WHERE trans_date BETWEEN DATE '2025-04-01' AND DATE '2025-06-15'

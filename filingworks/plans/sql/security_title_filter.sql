-- The trades in ordinary stock.
-- uses: valued_trades
SELECT src_pos, src_quarter, accession_number, security_title, trans_date, transdollars
FROM valued_trades
WHERE security_title LIKE 'Common%' OR security_title LIKE 'Shares%' OR security_title LIKE 'Stock%'

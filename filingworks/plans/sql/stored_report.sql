-- Each filing's largest trade.
-- uses: trade_ledger
SELECT src_quarter, * EXCLUDE (src_quarter, period_of_report)
FROM trade_ledger
QUALIFY row_number() OVER (PARTITION BY accession_number ORDER BY transdollars DESC, src_pos) = 1

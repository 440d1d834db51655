-- The surviving filings with a known issuer and owner, and which of the four screens hit each.
-- uses: trade_ledger, amendment_merge, price_move_screen, short_swing_sales, late_filings, unusual_trade_size
SELECT issuercik, rptownercik, accession_number, max(transdollars) AS dollars,
       bool_or(src_pos IN (SELECT src_pos FROM price_move_screen WHERE flagged)) AS price_move,
       bool_or(src_pos IN (SELECT src_pos FROM short_swing_sales)) AS short_swing,
       accession_number IN (SELECT accession_number FROM late_filings WHERE is_late) AS late,
       accession_number IN (SELECT accession_number FROM unusual_trade_size) AS large
FROM trade_ledger
WHERE issuercik <> '' AND rptownercik <> '' AND accession_number IN (SELECT accession_number FROM amendment_merge)
GROUP BY issuercik, rptownercik, accession_number

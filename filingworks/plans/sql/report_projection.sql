-- The 29 report fields of every ledger row.
-- uses: trade_ledger
SELECT * EXCLUDE (src_pos, src_quarter, period_of_report) FROM trade_ledger

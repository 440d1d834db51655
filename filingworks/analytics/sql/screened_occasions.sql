-- The distinct owners, symbols, days and directions that have closes, and whether the screen flags them.
-- uses: price_move_screen
SELECT DISTINCT rptownercik, issuertradingsymbol, trans_date, trans_acquired_disp_cd, flagged
FROM trade_ledger JOIN price_move_screen USING (src_pos)
WHERE rptownercik <> '' AND trans_acquired_disp_cd IN ('A', 'D') AND n_closes > 0

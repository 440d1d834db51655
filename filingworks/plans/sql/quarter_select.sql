-- The trades of the latest quarter.
-- uses: valued_trades
SELECT * FROM valued_trades WHERE src_quarter = (SELECT max(src_quarter) FROM nonderiv_trans)

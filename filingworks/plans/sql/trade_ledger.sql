-- The matched trades of each filing's earliest quarter that has any.
-- uses: matched_trades
SELECT * FROM matched_trades QUALIFY src_quarter = min(src_quarter) OVER (PARTITION BY accession_number)

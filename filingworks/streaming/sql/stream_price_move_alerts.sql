-- Each flagged trade with the first close that passes the threshold.
-- uses: price_move_screen
SELECT src_pos, trade.accession_number, base_close, price_date AS alert_date, close_price AS alert_close
FROM trade_ledger trade
JOIN price_move_screen USING (src_pos)
JOIN usable_closes ON symbol = issuertradingsymbol AND price_date BETWEEN trans_date AND trans_date + 8
WHERE flagged AND CASE trans_acquired_disp_cd WHEN 'A' THEN close_price * 100 > base_close * 110
                                              ELSE close_price * 110 < base_close * 100 END
QUALIFY price_date = min(price_date) OVER (PARTITION BY src_pos)

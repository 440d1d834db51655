-- Each trade's closes over a seven-day lookup, and whether they moved more than 10 percent in its favour.
-- uses: trade_ledger, usable_closes
SELECT src_pos, accession_number, count(close_price) AS n_closes, arg_min(close_price, price_date) AS base_close,
       max(close_price) AS max_close, min(close_price) AS min_close,
       coalesce(trans_acquired_disp_cd = 'A' AND max_close * 100 > base_close * 110
                OR trans_acquired_disp_cd = 'D' AND min_close * 110 < base_close * 100, false) AS flagged
FROM trade_ledger
LEFT JOIN usable_closes
       ON symbol = nullif(issuertradingsymbol, '') AND price_date BETWEEN trans_date AND trans_date + 8
GROUP BY src_pos, accession_number, trans_acquired_disp_cd

-- Each trade with the stored prices of a seven-day lookup from its date.
-- uses: trade_ledger, price_history
SELECT trade.src_pos, price_date, accession_number, trans_date, symbol,
       CAST(price_date - trans_date AS INTEGER) AS day_offset, close_price
FROM trade_ledger trade
JOIN price_history ON symbol = issuertradingsymbol AND price_date BETWEEN trans_date AND trans_date + 8
WHERE symbol <> ''

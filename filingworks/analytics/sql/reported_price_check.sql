-- Purchases and sales priced at over twice or under half the last close of the past week.
-- uses: trade_ledger, usable_closes
WITH matched AS (
    SELECT *
    FROM trade_ledger
    JOIN usable_closes ON symbol = issuertradingsymbol AND price_date BETWEEN trans_date - 7 AND trans_date
    WHERE trans_code IN ('P', 'S') AND trans_pricepershare > 0 AND symbol <> ''
    QUALIFY price_date = max(price_date) OVER (PARTITION BY src_pos)
)
SELECT src_pos, accession_number, trans_pricepershare, price_date, close_price,
       trans_pricepershare / close_price AS price_ratio, trans_shares * close_price AS dollars_at_close
FROM matched
WHERE trans_pricepershare > 2 * close_price OR trans_pricepershare < close_price / 2

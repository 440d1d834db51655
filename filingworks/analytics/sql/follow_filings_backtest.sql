-- Daily returns and wealth from holding, for 20 closes, each symbol whose purchase or sale has just been filed.
-- uses: trade_ledger, usable_closes
WITH series AS (
    SELECT symbol, price_date, row_number() OVER by_day AS close_no,
           close_price / lag(close_price) OVER by_day - 1 AS change
    FROM usable_closes
    WINDOW by_day AS (PARTITION BY symbol ORDER BY price_date)
), entries AS (
    SELECT symbol, filing_date, trans_code, min(close_no) AS entry_no
    FROM trade_ledger
    JOIN series ON symbol = issuertradingsymbol AND price_date BETWEEN filing_date + 1 AND filing_date + 8
    WHERE trans_code IN ('P', 'S') AND symbol <> '' AND trans_shares > 0 AND trans_pricepershare > 0
    GROUP BY ALL
), held AS (
    SELECT DISTINCT trans_code, symbol, price_date, change
    FROM entries JOIN series USING (symbol)
    WHERE close_no - entry_no BETWEEN 1 AND 20
), market AS (
    SELECT unnest(['P', 'S']) AS trans_code, *
    FROM (SELECT price_date, avg(change) AS market_return FROM series WHERE change IS NOT NULL GROUP BY ALL)
), days AS (
    SELECT trans_code, price_date, count(change) AS n_held, coalesce(avg(change), 0) AS day_return, market_return
    FROM market LEFT JOIN held USING (trans_code, price_date)
    GROUP BY ALL
), grown AS (
    SELECT *, product(1 + day_return) OVER (PARTITION BY trans_code ORDER BY price_date) AS wealth FROM days
)
SELECT *, greatest(max(wealth) OVER (PARTITION BY trans_code ORDER BY price_date), 1) AS peak_wealth FROM grown

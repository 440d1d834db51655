-- Mean market-adjusted returns from 10 closes before to 20 closes after purchases and sales.
-- uses: trade_ledger, usable_closes
WITH series AS (
    SELECT symbol, price_date, row_number() OVER by_day AS close_no,
           close_price / lag(close_price) OVER by_day - 1 AS change
    FROM usable_closes
    WINDOW by_day AS (PARTITION BY symbol ORDER BY price_date)
), adjusted AS (
    SELECT symbol, close_no, change - avg(change) OVER (PARTITION BY price_date) AS abnormal FROM series
), anchors AS (
    SELECT symbol, trans_date, trans_code, min(close_no) AS step_zero
    FROM trade_ledger
    JOIN series ON symbol = issuertradingsymbol AND price_date BETWEEN trans_date AND trans_date + 8
    WHERE trans_code IN ('P', 'S') AND symbol <> ''
    GROUP BY ALL
), means AS (
    SELECT trans_code, CAST(close_no - step_zero AS INTEGER) AS step_no, count(*) AS n_events,
           avg(abnormal) AS mean_abnormal
    FROM anchors JOIN adjusted USING (symbol)
    WHERE close_no - step_zero BETWEEN -10 AND 20 AND abnormal IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(mean_abnormal) OVER (PARTITION BY trans_code ORDER BY step_no) AS cumulative_abnormal FROM means

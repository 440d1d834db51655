-- The unbroken runs of days needed by trades without any close.
-- uses: price_move_screen
WITH unpriced AS (
    SELECT issuertradingsymbol AS symbol, trans_date, transdollars
    FROM trade_ledger JOIN price_move_screen USING (src_pos)
    WHERE n_closes = 0 AND trans_date IS NOT NULL AND issuertradingsymbol NOT IN ('', 'NONE', 'N/A')
), needed AS (
    SELECT DISTINCT symbol, trans_date + CAST(unnest(range(9)) AS INTEGER) AS needed_day FROM unpriced
), islands AS (
    SELECT *, needed_day - CAST(row_number() OVER (PARTITION BY symbol ORDER BY needed_day) AS INTEGER) AS island
    FROM needed
), runs AS (
    SELECT symbol, min(needed_day) AS first_day, max(needed_day) AS last_day FROM islands GROUP BY symbol, island
)
SELECT runs.symbol, first_day, last_day, count(*) AS n_trades, max(transdollars) AS largest_dollars
FROM runs JOIN unpriced ON unpriced.symbol = runs.symbol AND trans_date BETWEEN first_day AND last_day
GROUP BY ALL

-- The dates on which at least one symbol, and at least half of those then listed, have a close.
-- uses: usable_closes
WITH listings AS (
    SELECT min(price_date) AS first_date, max(price_date) AS last_date FROM usable_closes GROUP BY symbol
), dates AS (
    SELECT price_date, count(*) AS n_closes,
           (SELECT count(*) FROM listings WHERE price_date BETWEEN first_date AND last_date) AS n_listed
    FROM usable_closes
    GROUP BY price_date
)
SELECT price_date, row_number() OVER (ORDER BY price_date)::INTEGER AS day_no, n_closes, n_listed
FROM dates
WHERE 2 * n_closes >= n_listed

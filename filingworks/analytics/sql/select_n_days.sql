-- All stored prices of a seven-day lookup from 12 December 2024.
-- uses: price_history
SELECT symbol, price_date, close_price, CAST(price_date - DATE '2024-12-12' AS INTEGER) AS day_offset
FROM price_history
WHERE day_offset BETWEEN 0 AND 8

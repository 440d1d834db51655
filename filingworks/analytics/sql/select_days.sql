-- One ticker's stored prices from 1 to 9 April 2025.
-- uses: price_history
SELECT symbol, price_date, close_price
FROM price_history
WHERE symbol = 'ZYVQRA' AND price_date BETWEEN DATE '2025-04-01' AND DATE '2025-04-09'

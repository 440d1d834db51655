-- The first downloaded row of each symbol and day.
SELECT symbol, price_date, close_price, src_pos
FROM ticker_prices
QUALIFY src_pos = min(src_pos) OVER (PARTITION BY symbol, price_date)

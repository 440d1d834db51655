-- The stored days with a finite, positive close.
-- uses: price_history
SELECT symbol, price_date, close_price FROM price_history WHERE close_price > 0 AND isfinite(close_price)

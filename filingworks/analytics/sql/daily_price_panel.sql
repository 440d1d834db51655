-- Each symbol's latest close on every market day from its first close to its last.
-- uses: usable_closes, trading_calendar
WITH listings AS (
    SELECT symbol, min(price_date) AS first_date, max(price_date) AS last_date FROM usable_closes GROUP BY symbol
), listed_days AS (
    SELECT symbol, price_date, day_no FROM listings JOIN trading_calendar ON price_date BETWEEN first_date AND last_date
), filled AS (
    SELECT listed_days.*, closes.price_date AS close_date, close_price
    FROM listed_days ASOF JOIN usable_closes AS closes
         ON listed_days.symbol = closes.symbol AND listed_days.price_date >= closes.price_date
)
SELECT *, (SELECT count(*) FROM trading_calendar AS since
           WHERE since.price_date > close_date AND since.price_date <= filled.price_date)::INTEGER AS days_stale
FROM filled

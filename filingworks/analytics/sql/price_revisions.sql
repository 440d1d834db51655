-- The days whose latest usable close is not the stored one.
WITH days AS (
    SELECT symbol, price_date, count(*) AS n_downloads, first(close_price ORDER BY src_pos) AS stored_close,
           last(close_price ORDER BY src_pos) FILTER (close_price > 0 AND isfinite(close_price)) AS latest_close
    FROM ticker_prices
    GROUP BY symbol, price_date
)
SELECT * FROM days WHERE latest_close IS NOT NULL AND latest_close IS DISTINCT FROM stored_close

-- Each issuer's positive positions at the quarter ends of 2024 and 2025, priced at the last close of the past week.
-- uses: holding_lines, usable_closes
WITH ends AS (
    SELECT last_day(DATE '2024-03-01' + to_months(3 * CAST(unnest(range(8)) AS INTEGER))) AS quarter_end
), positions AS (
    SELECT *
    FROM holding_lines JOIN ends ON trans_date <= quarter_end
    QUALIFY row_number() OVER (PARTITION BY account, quarter_end ORDER BY trans_date DESC, src_pos DESC) = 1
), prices AS (
    SELECT symbol AS issuertradingsymbol, quarter_end, arg_max(close_price, price_date) AS price
    FROM usable_closes JOIN ends ON price_date BETWEEN quarter_end - 7 AND quarter_end
    WHERE symbol <> ''
    GROUP BY ALL
)
SELECT issuercik, quarter_end, count(*) AS n_accounts, sum(held) AS shares_held, count(price) AS n_priced,
       sum(held * price) AS market_value
FROM positions LEFT JOIN prices USING (issuertradingsymbol, quarter_end)
WHERE held > 0
GROUP BY ALL

-- Each owner's days with an option exercise, and what was sold or withheld on them.
-- uses: trade_ledger
WITH days AS (
    SELECT issuercik, rptownercik, trans_date, trans_code, sum(trans_shares) AS shares,
           sum(transdollars) / sum(trans_shares) AS price
    FROM trade_ledger
    WHERE trans_shares > 0 AND trans_pricepershare > 0 AND trans_date IS NOT NULL
      AND issuercik <> '' AND rptownercik <> ''
    GROUP BY ALL
)
SELECT issuercik, rptownercik, trans_date, exercise.shares AS shares_exercised, exercise.price AS strike_price,
       coalesce(sale.shares, 0) AS shares_sold, sale.price AS sale_price, coalesce(tax.shares, 0) AS shares_withheld,
       greatest(1 - (shares_sold + shares_withheld) / shares_exercised, 0) AS share_kept,
       least(shares_sold, shares_exercised) * coalesce(sale_price - strike_price, 0) AS realized_gain
FROM (SELECT * FROM days WHERE trans_code = 'M') exercise
LEFT JOIN (SELECT * FROM days WHERE trans_code = 'S') sale USING (issuercik, rptownercik, trans_date)
LEFT JOIN (SELECT * FROM days WHERE trans_code = 'F') tax USING (issuercik, rptownercik, trans_date)

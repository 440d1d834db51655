-- The sales priced above the same owner's cheapest purchase within 182 days.
-- uses: open_market_trades
WITH nearby AS (
    SELECT sale.issuercik, sale.rptownercik, sale.trans_date, count(*) AS n_nearby,
           min({'price': purchase.trans_pricepershare, 'pos': purchase.src_pos}) AS cheapest
    FROM (SELECT DISTINCT issuercik, rptownercik, trans_date FROM open_market_trades WHERE trans_code = 'S') sale
    JOIN open_market_trades purchase USING (issuercik, rptownercik)
    WHERE purchase.trans_code = 'P' AND abs(purchase.trans_date - sale.trans_date) <= 182
    GROUP BY ALL
)
SELECT src_pos, issuercik, rptownercik, trans_pricepershare AS sale_price, n_nearby, cheapest.pos AS purchase_pos,
       cheapest.price AS purchase_price, (sale_price - purchase_price) * trans_shares AS profit_ceiling
FROM open_market_trades JOIN nearby USING (issuercik, rptownercik, trans_date)
WHERE trans_code = 'S' AND sale_price > purchase_price

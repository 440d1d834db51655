-- The pairs of owners with three or more combinations of issuer, day and code in common.
-- uses: open_market_trades
WITH moves AS (
    SELECT *, count(*) OVER (PARTITION BY rptownercik) AS n_moves
    FROM (SELECT DISTINCT rptownercik, issuercik, trans_date, trans_code FROM open_market_trades)
)
SELECT a.rptownercik AS owner_a, b.rptownercik AS owner_b, count(*) AS n_shared, min(trans_date) AS first_date,
       max(trans_date) AS last_date, count(*) / (a.n_moves + b.n_moves - count(*)) AS overlap
FROM moves a JOIN moves b USING (issuercik, trans_date, trans_code)
WHERE a.rptownercik < b.rptownercik
GROUP BY a.rptownercik, b.rptownercik, a.n_moves, b.n_moves
HAVING count(*) >= 3

-- The months in which an account sold at least half of its shares.
-- uses: holding_lines
SELECT issuercik, rptownercik, account[3] AS security_title, account[4] AS direct_indirect_ownership,
       CAST(date_trunc('month', trans_date) AS DATE) AS month_start,
       sum(trans_shares) FILTER (trans_code = 'S' AND trans_shares > 0) AS shares_sold,
       last(held ORDER BY trans_date, src_pos) AS shares_left,
       shares_sold / (shares_sold + shares_left) AS share_sold
FROM holding_lines
GROUP BY issuercik, rptownercik, account, month_start
HAVING shares_left >= 0 AND share_sold >= 0.5

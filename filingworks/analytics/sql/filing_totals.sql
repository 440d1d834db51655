-- Shares, dollars and average price acquired and disposed per filing.
-- uses: trade_ledger
SELECT accession_number, issuercik, rptownercik, count(*) AS n_trades,
       coalesce(sum(trans_shares) FILTER (trans_acquired_disp_cd = 'A'), 0) AS shares_acquired,
       coalesce(sum(transdollars) FILTER (trans_acquired_disp_cd = 'A'), 0) AS dollars_acquired,
       dollars_acquired / nullif(shares_acquired, 0) AS price_acquired,
       coalesce(sum(trans_shares) FILTER (trans_acquired_disp_cd = 'D'), 0) AS shares_disposed,
       coalesce(sum(transdollars) FILTER (trans_acquired_disp_cd = 'D'), 0) AS dollars_disposed,
       dollars_disposed / nullif(shares_disposed, 0) AS price_disposed
FROM trade_ledger
WHERE trans_shares > 0 AND trans_pricepershare > 0
GROUP BY accession_number, issuercik, rptownercik

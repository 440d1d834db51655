-- The lines whose holding is more than 1.5 shares from the previous holding plus the shares traded.
-- uses: holding_lines
SELECT src_pos, issuercik, rptownercik, lag(src_pos) OVER in_account AS previous_pos,
       lag(held) OVER in_account + trans_shares * CASE trans_acquired_disp_cd WHEN 'A' THEN 1 WHEN 'D' THEN -1 END
           AS expected_shares,
       held AS reported_shares
FROM holding_lines
WINDOW in_account AS (PARTITION BY account ORDER BY trans_date, src_pos)
QUALIFY abs(reported_shares - expected_shares) > 1.5

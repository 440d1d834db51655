-- The first matched trade of each filing when trades are taken amount by amount, numbered in that order.
-- uses: group_by_amount, matched_trades
WITH kept AS (
    SELECT src_quarter, first_pos AS first_seen, src_pos, accession_number, transdollars
    FROM matched_trades JOIN group_by_amount USING (src_quarter, transdollars)
    QUALIFY row_number() OVER (PARTITION BY accession_number ORDER BY src_quarter, first_pos, src_pos) = 1
)
SELECT row_number() OVER (ORDER BY src_quarter, first_seen, src_pos) AS report_pos, * FROM kept

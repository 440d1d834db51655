-- Each quarter's trades by exact amount, numbered by first appearance.
-- uses: valued_trades
SELECT src_quarter, row_number() OVER (PARTITION BY src_quarter ORDER BY min(src_pos)) AS group_no, transdollars,
       min(src_pos) AS first_pos, count(*) AS n_trades, count(DISTINCT accession_number) AS n_filings,
       string_agg(CAST(src_pos AS VARCHAR), ',' ORDER BY src_pos) AS positions
FROM valued_trades
GROUP BY src_quarter, transdollars

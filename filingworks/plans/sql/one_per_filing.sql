-- The trade that each of the three rules keeps of a filing, in its earliest quarter.
-- uses: valued_trades
WITH seen AS (
    SELECT *, min(src_pos) OVER (PARTITION BY src_quarter, transdollars) AS first_seen
    FROM valued_trades
    QUALIFY src_quarter = min(src_quarter) OVER (PARTITION BY accession_number)
)
SELECT accession_number, src_quarter, count(*) AS n_trades,
       min(src_pos) AS first_pos,
       first(transdollars ORDER BY src_pos) AS first_dollars,
       first(src_pos ORDER BY transdollars DESC, src_pos) AS largest_pos,
       max(transdollars) AS largest_dollars,
       first(src_pos ORDER BY first_seen, src_pos) AS coded_pos,
       first(transdollars ORDER BY first_seen, src_pos) AS coded_dollars
FROM seen
GROUP BY accession_number, src_quarter

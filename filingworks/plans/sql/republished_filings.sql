-- The lines of each later publication of a filing, compared as a multiset with the publication before.
-- uses: typed_lines
WITH copies AS (
    SELECT accession_number, src_quarter, count(*) AS n,
           {
               'title': coalesce(security_title, ''), 'day': trans_date, 'code': coalesce(trans_code, ''),
               'shares': trans_shares, 'price': trans_pricepershare, 'side': coalesce(trans_acquired_disp_cd, '')
           } AS content
    FROM typed_lines
    GROUP BY ALL
), publications AS (
    SELECT accession_number, src_quarter, count(*) AS n_lines,
           lag(src_quarter) OVER earlier AS previous_quarter, lag(count(*)) OVER earlier AS n_previous
    FROM nonderiv_trans
    GROUP BY accession_number, src_quarter
    WINDOW earlier AS (PARTITION BY accession_number ORDER BY src_quarter)
), common AS (
    SELECT later.accession_number, later.src_quarter, earlier.src_quarter AS previous_quarter,
           CAST(sum(least(later.n, earlier.n)) AS BIGINT) AS n
    FROM copies later
    JOIN copies earlier
      ON later.accession_number = earlier.accession_number AND later.content IS NOT DISTINCT FROM earlier.content
    GROUP BY ALL
)
SELECT accession_number, src_quarter, previous_quarter,
       coalesce(n, 0) AS n_same, n_lines - n_same AS n_added, n_previous - n_same AS n_removed
FROM publications LEFT JOIN common USING (accession_number, src_quarter, previous_quarter)
WHERE previous_quarter IS NOT NULL

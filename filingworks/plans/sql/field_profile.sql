-- The blank and unreadable values of every raw field, per quarter.
-- uses: drop_footnotes, read_dates, read_numbers
WITH fields AS (
    SELECT 'nonderiv_trans' AS table_name, * FROM drop_footnotes
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (src_pos, src_quarter))))
    UNION ALL
    SELECT 'submissions', * FROM submissions
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (src_pos, src_quarter))))
    UNION ALL
    SELECT 'reporting_owners', * FROM reporting_owners
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (src_pos, src_quarter))))
), checked AS (
    SELECT table_name, src_quarter, column_name, coalesce(text, '') AS filed,
           CASE WHEN regexp_full_match(column_name, '.*_date|period_of_report') THEN read_dates.parsed IS NOT NULL
                WHEN regexp_full_match(column_name, 'trans_shares|trans_pricepershare|.*_folwng_trans')
                    THEN read_numbers.parsed IS NOT NULL
                WHEN column_name = 'nonderiv_trans_sk' THEN regexp_full_match(text, '\d{1,18}')
                ELSE true
           END AS readable
    FROM fields LEFT JOIN read_dates USING (text) LEFT JOIN read_numbers USING (text)
)
SELECT table_name, src_quarter, column_name, count(*) AS n_lines, count(*) FILTER (filed = '') AS n_blank,
       count(*) FILTER (filed <> '' AND NOT readable) AS n_unreadable, CAST(max(length(filed)) AS INTEGER) AS max_length
FROM checked
GROUP BY ALL

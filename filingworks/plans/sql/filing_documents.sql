-- What each exported document holds: a filing's submission and owners, and up to 1,000 of its lines.
-- uses: typed_lines, last_submission
WITH filings AS (
    SELECT src_quarter, accession_number FROM nonderiv_trans
    UNION SELECT src_quarter, accession_number FROM submissions
    UNION SELECT src_quarter, accession_number FROM reporting_owners
), numbered AS (
    SELECT *, 1 + (row_number() OVER (PARTITION BY src_quarter, accession_number ORDER BY src_pos) - 1) // 1000 AS part
    FROM typed_lines
), parts AS (
    SELECT src_quarter, accession_number, part, count(*) AS size, min(src_pos) AS first_pos, max(src_pos) AS last_pos,
           sum(transdollars ORDER BY src_pos) AS total
    FROM numbered
    GROUP BY ALL
), last_lines AS (
    SELECT * FROM reporting_owners
    QUALIFY src_pos = max(src_pos) OVER (PARTITION BY src_quarter, accession_number, coalesce(rptownercik, ''))
), listed AS (
    SELECT src_quarter, accession_number, count(*) AS owners, last(rptownername ORDER BY src_pos) AS last_owner_name
    FROM last_lines
    GROUP BY ALL
)
SELECT src_quarter, accession_number, coalesce(part, 1) AS part_no,
       count(*) OVER (PARTITION BY src_quarter, accession_number) AS n_parts, document_type, issuername,
       coalesce(owners, 0) AS n_owners, last_owner_name, coalesce(size, 0) AS n_lines, first_pos, last_pos,
       coalesce(total, 0) AS dollars
FROM filings
LEFT JOIN parts USING (src_quarter, accession_number)
LEFT JOIN last_submission USING (src_quarter, accession_number)
LEFT JOIN listed USING (src_quarter, accession_number)

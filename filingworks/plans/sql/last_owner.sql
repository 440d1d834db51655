-- The last owner line of each quarter and filing, with all its owner numbers in the order first listed.
WITH listed AS (
    SELECT src_quarter, accession_number, rptownercik, min(src_pos) AS first_pos
    FROM reporting_owners
    WHERE rptownercik <> ''
    GROUP BY ALL
), lists AS (
    SELECT src_quarter, accession_number, count(*) AS n, string_agg(rptownercik, ',' ORDER BY first_pos) AS ciks
    FROM listed
    GROUP BY ALL
)
SELECT src_quarter, accession_number, src_pos, rptownercik, rptownername, rptowner_relationship, rptowner_title,
       rptowner_txt, file_number, coalesce(n, 0) AS n_owners, coalesce(ciks, '') AS owner_ciks
FROM reporting_owners LEFT JOIN lists USING (src_quarter, accession_number)
QUALIFY src_pos = max(src_pos) OVER (PARTITION BY src_quarter, accession_number)

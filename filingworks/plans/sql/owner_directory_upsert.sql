-- Each owner's latest name and title, quarters and number of filings.
SELECT rptownercik,
       last(rptownername ORDER BY src_quarter, src_pos) FILTER (rptownername <> '') AS rptownername,
       last(rptowner_title ORDER BY src_quarter, src_pos) FILTER (rptowner_title <> '') AS rptowner_title,
       min(src_quarter) AS first_quarter, max(src_quarter) AS last_quarter,
       count(DISTINCT accession_number) AS n_filings
FROM reporting_owners
WHERE rptownercik <> ''
GROUP BY rptownercik

-- Each issuer's filings and amendments in the 28-day periods that start every Monday.
-- uses: read_dates
WITH periods AS (
    SELECT *, CAST(date_trunc('week', parsed) AS DATE) - unnest([0, 7, 14, 21]) AS period_start
    FROM submissions JOIN read_dates ON text = filing_date
    WHERE issuercik <> '' AND parsed IS NOT NULL
)
SELECT issuercik, period_start, count(DISTINCT accession_number) AS n_filings,
       count(DISTINCT accession_number) FILTER (document_type LIKE '%/A') AS n_amendments
FROM periods
GROUP BY issuercik, period_start

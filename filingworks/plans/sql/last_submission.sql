-- The last submission line of each quarter and filing, with the numbers of its lines and of different ones.
-- uses: read_dates
WITH filings AS (
    SELECT max(src_pos) AS src_pos, count(*) AS n_lines,
           count(DISTINCT [
               coalesce(period_of_report, ''), coalesce(filing_date, ''), coalesce(no_securities_owned, ''),
               coalesce(document_type, ''), coalesce(issuercik, ''), coalesce(issuername, ''),
               coalesce(issuertradingsymbol, '')
           ]) AS n_versions
    FROM submissions
    GROUP BY src_quarter, accession_number
)
SELECT src_quarter, accession_number, src_pos, period.parsed AS period_of_report, filed.parsed AS filing_date,
       no_securities_owned, document_type, issuercik, issuername, issuertradingsymbol, n_lines, n_versions
FROM submissions line
JOIN filings USING (src_pos)
LEFT JOIN read_dates period ON period.text = line.period_of_report
LEFT JOIN read_dates filed ON filed.text = line.filing_date

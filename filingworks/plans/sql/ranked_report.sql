-- Each filing's largest trade, numbered by dollar amount.
-- uses: stored_report
SELECT row_number() OVER (ORDER BY transdollars DESC, accession_number) AS report_pos, * EXCLUDE (src_quarter)
FROM stored_report

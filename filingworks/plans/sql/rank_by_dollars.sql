-- The first 100 rows of the report.
-- uses: ranked_report
SELECT * FROM ranked_report WHERE report_pos <= 100

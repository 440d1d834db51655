-- Every non-blank date field, as a day and as legacy export text.
-- uses: read_dates
WITH fields (table_name, src_pos, column_name, raw_text) AS (
    SELECT 'nonderiv_trans', src_pos, 'trans_date', trans_date FROM nonderiv_trans
    UNION ALL SELECT 'nonderiv_trans', src_pos, 'deemed_execution_date', deemed_execution_date FROM nonderiv_trans
    UNION ALL SELECT 'submissions', src_pos, 'filing_date', filing_date FROM submissions
    UNION ALL SELECT 'submissions', src_pos, 'period_of_report', period_of_report FROM submissions
)
SELECT fields.*, parsed AS parsed_date, printf('%04d%d%02d', year(parsed), month(parsed), day(parsed)) AS legacy_text
FROM fields JOIN read_dates ON text = raw_text
WHERE raw_text <> ''

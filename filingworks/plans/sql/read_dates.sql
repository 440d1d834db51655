-- Every text found in a date field, with the day it names or null.
WITH texts AS (
    SELECT trans_date AS text FROM nonderiv_trans
    UNION SELECT deemed_execution_date FROM nonderiv_trans
    UNION SELECT filing_date FROM submissions
    UNION SELECT period_of_report FROM submissions
), days AS (
    SELECT text,
           CAST(CASE
               WHEN regexp_full_match(text, '\d\d?-[A-Za-z]{3}-\d{4}') THEN try_strptime(text, '%d-%b-%Y')
               WHEN regexp_full_match(text, '\d\d?-\d\d?-\d{4}') THEN try_strptime(text, '%d-%m-%Y')
               WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d') THEN try_strptime(text, '%Y-%m-%d')
               WHEN regexp_full_match(text, '\d{8}') THEN try_strptime(text, '%Y%m%d')
           END AS DATE) AS parsed
    FROM texts
)
SELECT text, CASE WHEN year(parsed) >= 1 THEN parsed END AS parsed FROM days

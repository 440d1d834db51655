-- Each owner's group under chains of joint filings.
WITH RECURSIVE listed AS (
    SELECT DISTINCT src_quarter, accession_number, rptownercik FROM reporting_owners WHERE rptownercik <> ''
), ties AS (
    SELECT DISTINCT a.rptownercik, b.rptownercik AS partner
    FROM listed a JOIN listed b USING (src_quarter, accession_number)
), reach (rptownercik, origin) AS (
    SELECT rptownercik, rptownercik FROM listed
    UNION
    SELECT partner, origin FROM reach JOIN ties USING (rptownercik) WHERE origin < partner
), members AS (
    SELECT rptownercik, min(origin) AS group_cik FROM reach GROUP BY rptownercik
), totals AS (
    SELECT group_cik, count(DISTINCT rptownercik) AS group_size, count(DISTINCT accession_number) AS group_filings
    FROM members JOIN listed USING (rptownercik)
    GROUP BY group_cik
)
SELECT rptownercik, group_cik, group_size, group_filings FROM members JOIN totals USING (group_cik)

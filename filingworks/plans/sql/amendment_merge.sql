-- The ledger rows of the filings that no amendment replaces.
-- uses: trade_ledger
WITH filings AS (
    SELECT DISTINCT accession_number, issuercik, rptownercik, period_of_report, filing_date,
           coalesce(document_type LIKE '%/A', false) AS amends, regexp_replace(document_type, '/A$', '') AS form,
           CASE WHEN issuercik <> '' AND rptownercik <> '' AND period_of_report IS NOT NULL AND form <> '' THEN NULL
                ELSE accession_number
           END AS alone
    FROM trade_ledger
), judged AS (
    SELECT accession_number, bool_or(amends) OVER report AS amended, count(*) OVER report AS n_filings,
           row_number() OVER (report ORDER BY amends DESC, filing_date DESC NULLS LAST, accession_number DESC) AS place
    FROM filings
    WINDOW report AS (PARTITION BY issuercik, rptownercik, period_of_report, form, alone)
)
SELECT src_pos, accession_number, document_type, transdollars,
       CASE WHEN amended THEN n_filings - 1 ELSE 0 END AS n_replaced
FROM trade_ledger JOIN judged USING (accession_number)
WHERE NOT amended OR place = 1

-- The weekdays from each Form 4's first trade to its filing, counted one by one.
-- uses: trade_ledger
WITH filings AS (
    SELECT accession_number, issuercik, rptownercik, min(trans_date) AS first_trade_date, filing_date,
           count(*) FILTER (trans_timeliness = 'L') > 0 AS declared_late
    FROM trade_ledger
    WHERE document_type = '4' AND filing_date IS NOT NULL
    GROUP BY accession_number, issuercik, rptownercik, filing_date
)
SELECT * EXCLUDE (declared_late),
       CAST(len([n FOR n IN range(1, filing_date - first_trade_date + 1)
                 IF isodow(first_trade_date + CAST(n AS INTEGER)) <= 5]) AS INTEGER) AS weekdays_taken,
       weekdays_taken > 2 AS is_late, declared_late
FROM filings
WHERE first_trade_date IS NOT NULL

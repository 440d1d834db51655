-- The filings above ten times the median size of the owner's previous five to twenty.
-- uses: trade_ledger
WITH filings AS (
    SELECT accession_number, rptownercik, filing_date, max(transdollars) AS largest_dollars
    FROM trade_ledger
    WHERE transdollars > 0 AND filing_date IS NOT NULL AND rptownercik <> ''
    GROUP BY ALL
)
SELECT *, count(*) OVER history AS n_history, median(largest_dollars) OVER history AS median_dollars
FROM filings
WINDOW history AS (
    PARTITION BY rptownercik ORDER BY filing_date, accession_number ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING
)
QUALIFY n_history >= 5 AND largest_dollars > 10 * median_dollars

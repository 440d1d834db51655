-- The periods in which each issuer filed under one name and symbol.
-- uses: last_submission
WITH days AS (
    SELECT issuercik, filing_date,
           upper(replace(trim(issuername, ' '), 'ß', 'ss')) AS name,
           upper(replace(trim(coalesce(issuertradingsymbol, ''), ' '), 'ß', 'ss')) AS symbol
    FROM last_submission
    WHERE issuercik <> '' AND filing_date IS NOT NULL AND name <> ''
    QUALIFY src_pos = max(src_pos) OVER (PARTITION BY issuercik, filing_date)
), starts AS (
    SELECT * FROM days
    QUALIFY [name, symbol] IS DISTINCT FROM lag([name, symbol]) OVER (PARTITION BY issuercik ORDER BY filing_date)
)
SELECT issuercik, CAST(row_number() OVER by_day AS INTEGER) AS version_no, name AS issuername,
       symbol AS issuertradingsymbol, filing_date AS valid_from, lead(filing_date) OVER by_day AS valid_to
FROM starts
WINDOW by_day AS (PARTITION BY issuercik ORDER BY filing_date)

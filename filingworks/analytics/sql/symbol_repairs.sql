-- A priced symbol for each issuer and filed symbol that has no prices.
-- uses: last_submission
WITH filed AS (
    SELECT issuercik, coalesce(issuertradingsymbol, '') AS filed_symbol, count(*) AS n_filings,
           max(filing_date) AS last_filed
    FROM last_submission
    WHERE issuercik <> ''
    GROUP BY ALL
), priced AS (
    SELECT DISTINCT symbol FROM ticker_prices WHERE symbol <> ''
), candidates AS (
    SELECT issuercik, filed_symbol, unnest(pieces) AS symbol, 'tidied_text' AS evidence,
           generate_subscripts(pieces, 1) AS place, NULL AS seen
    FROM (SELECT *, regexp_split_to_array(upper(filed_symbol), '[ ,;]+') AS pieces FROM filed)
    UNION ALL
    SELECT issuercik, filed.filed_symbol, other.filed_symbol, 'same_issuer', NULL, other.last_filed
    FROM filed JOIN filed other USING (issuercik)
)
SELECT issuercik, filed_symbol, n_filings, symbol, evidence
FROM filed JOIN candidates USING (issuercik, filed_symbol) JOIN priced USING (symbol)
WHERE filed_symbol NOT IN (SELECT symbol FROM priced)
QUALIFY row_number() OVER (
    PARTITION BY issuercik, filed_symbol ORDER BY place NULLS LAST, seen DESC NULLS LAST, symbol
) = 1

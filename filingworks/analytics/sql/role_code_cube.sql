-- Trades, filings and dollars by quarter, role and code; each trade is listed once in every cell it belongs to.
-- uses: trade_ledger
WITH trades AS (
    SELECT *, CAST(unnest(range(8)) AS INTEGER) AS total_mask,
           list_distinct([trim(piece, ' ') FOR piece IN string_split(rptowner_relationship, ',')
                          IF trim(piece, ' ') <> '']) AS roles
    FROM trade_ledger
), entries AS (
    SELECT total_mask, accession_number, transdollars,
           CASE WHEN total_mask & 4 > 0 THEN '*' ELSE src_quarter END AS src_quarter,
           unnest(CASE WHEN total_mask & 2 > 0 THEN ['*'] WHEN len(roles) > 0 THEN roles ELSE [''] END) AS owner_role,
           CASE WHEN total_mask & 1 > 0 THEN '*' ELSE coalesce(trans_code, '') END AS trans_code
    FROM trades
)
SELECT total_mask, src_quarter, owner_role, trans_code, count(*) AS n_trades,
       count(DISTINCT accession_number) AS n_filings, sum(transdollars) AS dollars
FROM entries
GROUP BY ALL

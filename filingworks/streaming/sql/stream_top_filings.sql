-- Each quarter's ten largest filings.
-- uses: valued_trades
WITH filings AS (
    SELECT * FROM valued_trades
    QUALIFY row_number() OVER (PARTITION BY src_quarter, accession_number ORDER BY transdollars DESC, src_pos) = 1
)
SELECT src_quarter,
       CAST(row_number() OVER (PARTITION BY src_quarter ORDER BY transdollars DESC, accession_number) AS INTEGER)
           AS board_pos,
       accession_number, src_pos, transdollars
FROM filings
QUALIFY board_pos <= 10

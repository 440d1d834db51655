-- Every text found in a number field that is a finite decimal, with its value.
WITH texts AS (
    SELECT trans_shares AS text FROM nonderiv_trans
    UNION SELECT trans_pricepershare FROM nonderiv_trans
    UNION SELECT shrs_ownd_folwng_trans FROM nonderiv_trans
    UNION SELECT valu_ownd_folwng_trans FROM nonderiv_trans
)
SELECT text, TRY_CAST(trim(text, ' ') AS DOUBLE) AS parsed
FROM texts
WHERE regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') AND isfinite(parsed)

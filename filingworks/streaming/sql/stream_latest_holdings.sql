-- The latest stated holding of each account.
-- uses: typed_lines, last_submission, last_owner
WITH stated AS (
    SELECT issuercik, rptownercik, coalesce(security_title, '') AS security_title,
           coalesce(direct_indirect_ownership, '') AS direct_indirect_ownership,
           line.src_pos, trans_date, shrs_ownd_folwng_trans AS shares_held
    FROM typed_lines line
    JOIN last_submission USING (src_quarter, accession_number)
    JOIN last_owner USING (src_quarter, accession_number)
    WHERE issuercik <> '' AND rptownercik <> '' AND trans_date IS NOT NULL AND shares_held IS NOT NULL
)
SELECT * FROM stated
QUALIFY row_number() OVER (
    PARTITION BY issuercik, rptownercik, security_title, direct_indirect_ownership
    ORDER BY trans_date DESC, src_pos DESC
) = 1

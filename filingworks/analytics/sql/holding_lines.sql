-- The dated lines that state a holding and have a known issuer and owner, from each filing's earliest such quarter.
-- uses: typed_lines, last_submission, last_owner
SELECT line.src_pos, issuercik, rptownercik, issuertradingsymbol, trans_date, trans_code, trans_shares,
       trans_acquired_disp_cd, shrs_ownd_folwng_trans AS held,
       [issuercik, rptownercik, coalesce(security_title, ''), coalesce(direct_indirect_ownership, '')] AS account
FROM typed_lines line
JOIN last_submission USING (src_quarter, accession_number)
JOIN last_owner USING (src_quarter, accession_number)
WHERE trans_date IS NOT NULL AND held IS NOT NULL AND issuercik <> '' AND rptownercik <> ''
QUALIFY src_quarter = min(src_quarter) OVER (PARTITION BY accession_number)

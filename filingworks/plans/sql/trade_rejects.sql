-- The lines that are not trades, with the first reason that applies.
-- uses: typed_lines
SELECT src_pos, raw.src_quarter, raw.accession_number, raw.trans_shares, raw.trans_pricepershare,
       CASE WHEN coalesce(raw.trans_shares, '') = '' THEN 'blank_shares'
            WHEN coalesce(raw.trans_pricepershare, '') = '' THEN 'blank_price'
            WHEN transdollars IS NULL THEN 'bad_number'
            ELSE 'zero_value'
       END AS reason
FROM nonderiv_trans raw JOIN typed_lines USING (src_pos)
WHERE coalesce(transdollars, 0) = 0

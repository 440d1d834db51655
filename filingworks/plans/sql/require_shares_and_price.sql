-- The lines that state both shares and a price.
SELECT src_pos, src_quarter, accession_number, trans_shares, trans_pricepershare
FROM nonderiv_trans
WHERE trans_shares <> '' AND trans_pricepershare <> ''

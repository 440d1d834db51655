-- Shares, price and their product for every line.
-- uses: typed_lines
SELECT src_pos, src_quarter, accession_number, trans_shares, trans_pricepershare, transdollars FROM typed_lines

-- The raw transaction lines without the columns of footnote marks.
SELECT * EXCLUDE (security_title_fn, trans_date_fn, trans_shares_fn, trans_pricepershare_fn, nature_of_ownership_fn)
FROM nonderiv_trans

-- All transaction lines with their dates and numbers read, and shares times price where that is finite.
-- uses: read_dates, read_numbers
SELECT src_pos, src_quarter, accession_number,
       CASE WHEN regexp_full_match(nonderiv_trans_sk, '\d{1,18}') THEN TRY_CAST(nonderiv_trans_sk AS BIGINT) END
           AS nonderiv_trans_sk,
       security_title, traded.parsed AS trans_date, deemed.parsed AS deemed_execution_date,
       trans_form_type, trans_code, equity_swap_involved, trans_timeliness,
       shares.parsed AS trans_shares, price.parsed AS trans_pricepershare, trans_acquired_disp_cd,
       held.parsed AS shrs_ownd_folwng_trans, worth.parsed AS valu_ownd_folwng_trans,
       direct_indirect_ownership, nature_of_ownership,
       CASE WHEN isfinite(shares.parsed * price.parsed) THEN shares.parsed * price.parsed END AS transdollars
FROM nonderiv_trans line
LEFT JOIN read_dates traded ON traded.text = line.trans_date
LEFT JOIN read_dates deemed ON deemed.text = line.deemed_execution_date
LEFT JOIN read_numbers shares ON shares.text = line.trans_shares
LEFT JOIN read_numbers price ON price.text = line.trans_pricepershare
LEFT JOIN read_numbers held ON held.text = line.shrs_ownd_folwng_trans
LEFT JOIN read_numbers worth ON worth.text = line.valu_ownd_folwng_trans

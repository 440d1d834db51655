-- The report as it reads back from CSV, where null text has become empty text.
-- uses: stored_report
SELECT * EXCLUDE (src_quarter, src_pos) REPLACE (
    coalesce(security_title, '') AS security_title,
    coalesce(trans_form_type, '') AS trans_form_type,
    coalesce(trans_code, '') AS trans_code,
    coalesce(equity_swap_involved, '') AS equity_swap_involved,
    coalesce(trans_timeliness, '') AS trans_timeliness,
    coalesce(trans_acquired_disp_cd, '') AS trans_acquired_disp_cd,
    coalesce(direct_indirect_ownership, '') AS direct_indirect_ownership,
    coalesce(nature_of_ownership, '') AS nature_of_ownership,
    coalesce(no_securities_owned, '') AS no_securities_owned,
    coalesce(document_type, '') AS document_type,
    coalesce(issuercik, '') AS issuercik,
    coalesce(issuername, '') AS issuername,
    coalesce(issuertradingsymbol, '') AS issuertradingsymbol,
    coalesce(rptownercik, '') AS rptownercik,
    coalesce(rptownername, '') AS rptownername,
    coalesce(rptowner_relationship, '') AS rptowner_relationship,
    coalesce(rptowner_title, '') AS rptowner_title,
    coalesce(rptowner_txt, '') AS rptowner_txt,
    coalesce(file_number, '') AS file_number
)
FROM stored_report

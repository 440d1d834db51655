-- Each quarter's lines by what becomes of them on the way to the report.
-- uses: trade_rejects, orphan_audit, stored_report
WITH fates AS (
    SELECT line.src_quarter, line.transdollars,
           CASE WHEN reason IS NOT NULL THEN reason
                WHEN line.src_pos IN (SELECT src_pos FROM orphan_audit) THEN 'orphan'
                WHEN kept.src_quarter < line.src_quarter THEN 'already_loaded'
                WHEN kept.src_pos <> line.src_pos THEN 'discarded'
                ELSE 'reported'
           END AS fate
    FROM typed_lines line
    LEFT JOIN trade_rejects reject ON reject.src_pos = line.src_pos
    LEFT JOIN stored_report kept ON kept.accession_number = line.accession_number
)
SELECT src_quarter, count(*) AS n_lines,
       count(*) FILTER (fate IN ('blank_shares', 'blank_price')) AS n_blank,
       count(*) FILTER (fate = 'bad_number') AS n_bad_number,
       count(*) FILTER (fate = 'zero_value') AS n_zero,
       count(*) FILTER (fate = 'orphan') AS n_orphan,
       count(*) FILTER (fate = 'already_loaded') AS n_already_loaded,
       count(*) FILTER (fate = 'discarded') AS n_discarded,
       count(*) FILTER (fate = 'reported') AS n_reported,
       coalesce(sum(transdollars) FILTER (fate = 'discarded'), 0) AS dollars_discarded,
       coalesce(sum(transdollars) FILTER (fate = 'reported'), 0) AS dollars_reported
FROM fates
GROUP BY src_quarter

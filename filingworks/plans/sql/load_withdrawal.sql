-- The differences between the tables that loads 1, then 1 and 2, then all three, and at last 1 and 3 give.
-- uses: matched_trades
WITH offers AS (
    SELECT 1 AS load_no, * FROM matched_trades WHERE src_quarter < '2024q3'
    UNION ALL
    SELECT 2, * FROM matched_trades WHERE src_quarter BETWEEN '2024q3' AND '2025q1'
    UNION ALL
    SELECT 3, * FROM matched_trades WHERE src_quarter >= '2025q1'
), standing (commit_no, load_no) AS (
    VALUES (1, 1), (2, 1), (2, 2), (3, 1), (3, 2), (3, 3), (4, 1), (4, 3)
), tables_after AS (
    SELECT commit_no, accession_number, src_pos AS new_pos, transdollars AS new_dollars
    FROM standing JOIN offers USING (load_no)
    QUALIFY row_number() OVER (
        PARTITION BY commit_no, accession_number ORDER BY load_no, src_quarter, transdollars DESC, src_pos) = 1
), tables_before AS (
    SELECT commit_no + 1 AS commit_no, accession_number, new_pos AS old_pos, new_dollars AS old_dollars
    FROM tables_after WHERE commit_no < 4
)
SELECT commit_no, accession_number,
       CASE WHEN old_pos IS NULL THEN 'added' WHEN new_pos IS NULL THEN 'removed' ELSE 'replaced' END AS change_kind,
       old_pos, old_dollars, new_pos, new_dollars
FROM tables_before FULL JOIN tables_after USING (commit_no, accession_number)
WHERE old_pos IS DISTINCT FROM new_pos

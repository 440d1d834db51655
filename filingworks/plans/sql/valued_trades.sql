-- The transaction lines with a finite, non-zero amount.
-- uses: typed_lines
SELECT * FROM typed_lines WHERE transdollars <> 0

-- One row per case, filing and screen that hit it.
-- uses: screened_filings, review_cases
SELECT case_no, issuercik, rptownercik, accession_number, screen, dollars AS largest_dollars
FROM screened_filings UNPIVOT (is_hit FOR screen IN (price_move, short_swing, late, large))
JOIN review_cases USING (issuercik, rptownercik)
WHERE is_hit

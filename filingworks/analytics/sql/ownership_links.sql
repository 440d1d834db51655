-- The pairs of owner and issuer named on one filing, and whether the owner is ever listed there as a director.
-- uses: last_submission
SELECT rptownercik, issuercik,
       count(*) FILTER (regexp_matches(rptowner_relationship, '(^|,) *Director *(,|$)')) > 0 AS is_director
FROM reporting_owners JOIN last_submission USING (src_quarter, accession_number)
WHERE rptownercik <> '' AND issuercik <> ''
GROUP BY rptownercik, issuercik

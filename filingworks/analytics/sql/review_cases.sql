-- One case per issuer and owner with a hit, ranked by the number of screens that hit and then by size.
-- uses: screened_filings
WITH filings AS (
    SELECT *, price_move OR short_swing OR late OR large AS is_hit FROM screened_filings
), pairs AS (
    SELECT issuercik, rptownercik, count(*) AS n_filings, count(*) FILTER (is_hit) AS n_hit,
           count(*) FILTER (price_move) AS n_price_move, count(*) FILTER (short_swing) AS n_short_swing,
           count(*) FILTER (late) AS n_late, count(*) FILTER (large) AS n_large,
           max(dollars) FILTER (is_hit) AS largest_dollars,
           first(accession_number ORDER BY dollars DESC, accession_number) FILTER (is_hit) AS lead_accession
    FROM filings
    GROUP BY issuercik, rptownercik
)
SELECT row_number() OVER (ORDER BY sign(n_price_move) + sign(n_short_swing) + sign(n_late) + sign(n_large) DESC,
                                   largest_dollars DESC, issuercik, rptownercik) AS case_no, *
FROM pairs
WHERE n_hit > 0

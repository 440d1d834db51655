-- The pairs of issuers with a director in common.
-- uses: ownership_links
WITH seats AS (SELECT *, count(*) OVER (PARTITION BY issuercik) AS n_seats FROM ownership_links WHERE is_director)
SELECT a.issuercik AS issuer_a, b.issuercik AS issuer_b, count(*) AS n_shared,
       count(*) / (a.n_seats + b.n_seats - count(*)) AS overlap
FROM seats a JOIN seats b USING (rptownercik)
WHERE a.issuercik < b.issuercik
GROUP BY a.issuercik, b.issuercik, a.n_seats, b.n_seats

-- The hit rate of each owner with five or more occasions, against that of all owners.
-- uses: screened_occasions
WITH owners AS (
    SELECT rptownercik, count(*) AS n_occasions, count(*) FILTER (flagged) AS n_flagged,
           (SELECT avg(CAST(flagged AS INTEGER)) FROM screened_occasions) AS p
    FROM screened_occasions
    GROUP BY rptownercik
)
SELECT rptownercik, n_occasions, n_flagged, n_flagged / n_occasions AS hit_rate,
       CASE WHEN p > 0 AND p < 1 THEN (n_flagged - n_occasions * p) / sqrt(n_occasions * p * (1 - p)) END AS z_score
FROM owners
WHERE n_occasions >= 5

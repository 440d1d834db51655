-- The pairs of owners of one issuer whose names are at most one edit apart.
-- DuckDB's edit distance counts bytes, so the edit is looked for letter by letter.
-- uses: ownership_links, owner_directory_upsert
WITH listed AS (
    SELECT issuercik, rptownercik, upper(replace(regexp_replace(rptownername, '[ .,]', '', 'g'), 'ß', 'ss')) AS name
    FROM ownership_links JOIN owner_directory_upsert USING (rptownercik)
), shortened AS (
    SELECT *, [left(name, n) || substr(name, n + 2) FOR n IN range(length(name))] AS cuts FROM listed WHERE name <> ''
)
SELECT a.rptownercik AS owner_a, b.rptownercik AS owner_b, CAST(a.name <> b.name AS INTEGER) AS edit_distance,
       count(*) AS n_shared_issuers
FROM shortened a JOIN shortened b USING (issuercik)
WHERE a.rptownercik < b.rptownercik
  AND (list_contains(a.cuts, b.name) OR list_contains(b.cuts, a.name)
       OR len([n FOR n IN range(1, len(a.cuts) + 1) IF a.cuts[n] = b.cuts[n]]) > 0)
GROUP BY ALL

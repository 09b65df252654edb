-- Status of each distinct ballot: valid (a full permutation of 1..candidates),
-- partial (right length, distinct in-range entries, some empty) or invalid.
WITH b AS (SELECT ballot_id, any_value(election_id) AS election_id, any_value(candidates) AS candidates,
                  any_value(ranking) AS ranking
           FROM election_ballots GROUP BY ballot_id),
s AS (SELECT *, list_filter(ranking, lambda x: x IS NOT NULL) AS nn FROM b)
SELECT ballot_id, election_id,
       CASE WHEN ranking IS NULL OR len(ranking) <> candidates THEN 'invalid'
            WHEN len(nn) = candidates AND list_sort(nn)::BIGINT[] = generate_series(1, candidates) THEN 'valid'
            WHEN len(list_distinct(nn)) = len(nn)
                 AND len(list_filter(nn, lambda x: x < 1 OR x > candidates)) = 0 THEN 'partial'
            ELSE 'invalid' END AS status
FROM s

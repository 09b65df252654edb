-- Voter-weighted mean position of each candidate, as a list indexed by candidate.
WITH b AS (SELECT ballot_id, any_value(election_id) AS election_id, any_value(candidates) AS candidates,
                  any_value(voters) AS voters, any_value(ranking) AS ranking
           FROM election_ballots GROUP BY ballot_id),
v AS (SELECT * FROM b
      WHERE ranking IS NOT NULL AND len(ranking) = candidates
        AND len(list_filter(ranking, lambda x: x IS NOT NULL)) = candidates
        AND list_sort(ranking)::BIGINT[] = generate_series(1, candidates)),
pos AS (SELECT ballot_id, election_id, candidates, voters,
               unnest(ranking) AS c, unnest(generate_series(1, candidates)) AS p FROM v),
r AS (SELECT election_id, max(candidates) AS candidates, c,
             sum(voters * p) / sum(voters) AS mr
      FROM pos GROUP BY election_id, c)
SELECT election_id, CAST(max(candidates) AS INTEGER) AS candidates,
       list(CAST(mr AS DOUBLE) ORDER BY c) AS mean_ranks
FROM r GROUP BY election_id

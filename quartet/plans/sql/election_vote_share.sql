-- Each valid ballot's voters over the voters of all valid ballots of its election.
WITH b AS (SELECT ballot_id, any_value(election_id) AS election_id, any_value(candidates) AS candidates,
                  any_value(voters) AS voters, any_value(ranking) AS ranking
           FROM election_ballots GROUP BY ballot_id),
v AS (SELECT * FROM b
      WHERE ranking IS NOT NULL AND len(ranking) = candidates
        AND len(list_filter(ranking, lambda x: x IS NOT NULL)) = candidates
        AND list_sort(ranking)::BIGINT[] = generate_series(1, candidates)),
pos AS (SELECT ballot_id, election_id, candidates, voters,
               unnest(ranking) AS c, unnest(generate_series(1, candidates)) AS p FROM v)
SELECT ballot_id, election_id, voters,
       CAST(voters AS DOUBLE) / sum(voters) OVER (PARTITION BY election_id) AS share
FROM v

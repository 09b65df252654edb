-- Borda points (m + 1 - position, weighted by voters) and standing per candidate.
WITH b AS (SELECT ballot_id, any_value(election_id) AS election_id, any_value(candidates) AS candidates,
                  any_value(voters) AS voters, any_value(ranking) AS ranking
           FROM election_ballots GROUP BY ballot_id),
v AS (SELECT * FROM b
      WHERE ranking IS NOT NULL AND len(ranking) = candidates
        AND len(list_filter(ranking, lambda x: x IS NOT NULL)) = candidates
        AND list_sort(ranking)::BIGINT[] = generate_series(1, candidates)),
pos AS (SELECT ballot_id, election_id, candidates, voters,
               unnest(ranking) AS c, unnest(generate_series(1, candidates)) AS p FROM v),
pts AS (SELECT election_id, c, sum(voters * (candidates + 1 - p)) AS points FROM pos GROUP BY election_id, c)
SELECT election_id, CAST(c AS INTEGER) AS candidate, CAST(points AS BIGINT) AS points,
       CAST(row_number() OVER (PARTITION BY election_id ORDER BY points DESC, c) AS INTEGER) AS standing
FROM pts

-- Voter weight placing a before b, for every ordered pair of every election with valid ballots.
WITH b AS (SELECT ballot_id, any_value(election_id) AS election_id, any_value(candidates) AS candidates,
                  any_value(voters) AS voters, any_value(ranking) AS ranking
           FROM election_ballots GROUP BY ballot_id),
v AS (SELECT * FROM b
      WHERE ranking IS NOT NULL AND len(ranking) = candidates
        AND len(list_filter(ranking, lambda x: x IS NOT NULL)) = candidates
        AND list_sort(ranking)::BIGINT[] = generate_series(1, candidates)),
pos AS (SELECT ballot_id, election_id, candidates, voters,
               unnest(ranking) AS c, unnest(generate_series(1, candidates)) AS p FROM v),
e AS (SELECT election_id, max(candidates) AS m, sum(voters) AS total FROM v GROUP BY election_id),
w AS (SELECT x.election_id, x.c AS a, y.c AS b, sum(x.voters) AS weight
      FROM pos x JOIN pos y ON x.ballot_id = y.ballot_id AND x.p < y.p GROUP BY ALL),
ga AS (SELECT election_id, total, m, unnest(generate_series(1, m)) AS a FROM e),
grid AS (SELECT election_id, total, a, unnest(generate_series(1, m)) AS b FROM ga)
SELECT g.election_id, CAST(g.a AS INTEGER) AS a, CAST(g.b AS INTEGER) AS b,
       CAST(coalesce(w.weight, 0) AS BIGINT) AS weight,
       CAST(coalesce(w.weight, 0) AS DOUBLE) / g.total AS share
FROM grid g LEFT JOIN w ON g.election_id = w.election_id AND g.a = w.a AND g.b = w.b
WHERE g.a <> g.b

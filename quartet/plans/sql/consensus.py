"""Reference SQL (DuckDB dialect) for exact Kemeny-Young consensus and the
queries built on it: every permutation of each election's candidates is
enumerated by a recursive CTE and scored from the pair weights.
"""

from __future__ import annotations

VALID = """b AS (
  SELECT ballot_id, any_value(election_id) AS election_id, any_value(candidates) AS candidates,
         any_value(voters) AS voters, any_value(ranking) AS ranking
  FROM election_ballots GROUP BY ballot_id),
v AS (
  SELECT * FROM b
  WHERE ranking IS NOT NULL AND len(ranking) = candidates
    AND len(list_filter(ranking, lambda x: x IS NOT NULL)) = candidates
    AND list_sort(ranking)::BIGINT[] = generate_series(1, candidates)),
pos AS (
  SELECT ballot_id, election_id, candidates, voters,
         unnest(ranking) AS c, unnest(generate_series(1, candidates)) AS p FROM v)"""

WEIGHTS = """e AS (
  SELECT election_id, max(candidates) AS m, sum(voters) AS total FROM v GROUP BY election_id),
w AS (
  SELECT x.election_id, x.c AS a, y.c AS b, sum(x.voters) AS weight
  FROM pos x JOIN pos y ON x.ballot_id = y.ballot_id AND x.p < y.p GROUP BY ALL),
ga AS (SELECT election_id, m, total, unnest(generate_series(1, m)) AS a FROM e),
grid AS (SELECT election_id, m, total, a, unnest(generate_series(1, m)) AS b FROM ga),
matrix AS (
  SELECT g.election_id, any_value(g.m) AS m, any_value(g.total) AS total,
         list(coalesce(w.weight, 0) ORDER BY g.a, g.b) AS wm
  FROM grid g LEFT JOIN w ON g.election_id = w.election_id AND g.a = w.a AND g.b = w.b
  GROUP BY g.election_id)"""

PERMUTATIONS = """sizes AS (SELECT DISTINCT m FROM e),
perms AS (
  WITH RECURSIVE p(m, ordering) AS (
    SELECT s.m, [CAST(c AS INTEGER)] FROM sizes s, generate_series(1, 8) t(c) WHERE c <= s.m
    UNION ALL
    SELECT p.m, list_append(p.ordering, CAST(c AS INTEGER))
    FROM p, generate_series(1, 8) t(c)
    WHERE c <= p.m AND len(p.ordering) < p.m AND NOT list_contains(p.ordering, CAST(c AS INTEGER)))
  SELECT m, ordering FROM p WHERE len(ordering) = m),
pairs AS (
  SELECT s.m, list([i, j] ORDER BY i, j) AS ij
  FROM sizes s, generate_series(1, 8) ti(i), generate_series(1, 8) tj(j)
  WHERE i < j AND j <= s.m GROUP BY s.m),
scores AS (
  SELECT x.election_id, x.m, x.total, p.ordering,
         list_sum(list_transform(q.ij, lambda k: x.wm[(p.ordering[k[1]] - 1) * x.m + p.ordering[k[2]]]))
           AS score
  FROM matrix x JOIN perms p ON p.m = x.m JOIN pairs q ON q.m = x.m),
consensus AS (
  SELECT election_id, m, total, ordering, score FROM (
    SELECT *, row_number() OVER (PARTITION BY election_id ORDER BY score DESC, ordering) AS rn
    FROM scores)
  WHERE rn = 1)"""

BORDA = """borda AS (
  SELECT election_id, c, sum(voters * (candidates + 1 - p)) AS points FROM pos GROUP BY election_id, c),
standing AS (
  SELECT election_id, c,
         row_number() OVER (PARTITION BY election_id ORDER BY points DESC, c) AS standing
  FROM borda),
borda_order AS (
  SELECT election_id, list(CAST(c AS INTEGER) ORDER BY standing) AS borda_order
  FROM standing GROUP BY election_id),
compared AS (
  SELECT k.election_id, o.borda_order, k.ordering AS consensus,
         100.0 * len(list_filter(generate_series(1, k.m), lambda i: o.borda_order[i] = k.ordering[i])) / k.m
           AS order_accuracy,
         o.borda_order[1] = k.ordering[1] AS winner_match,
         k.ordering[1] AS truth, o.borda_order[1] AS predicted
  FROM consensus k JOIN borda_order o ON k.election_id = o.election_id)"""


def _chain(*fragments: str) -> str:
    return "WITH " + ",\n".join(fragments) + "\n"


_KEMENY = (VALID, WEIGHTS, PERMUTATIONS)

KEMENY_ORDER_SCORES = _chain(*_KEMENY) + """SELECT election_id, ordering, CAST(score AS BIGINT) AS score
FROM scores"""

KEMENY_CONSENSUS = _chain(*_KEMENY) + """SELECT election_id, CAST(m AS INTEGER) AS candidates,
       ordering AS consensus, ordering[1] AS winner, CAST(score AS BIGINT) AS score,
       CAST(score AS DOUBLE) / total AS score_share
FROM consensus"""

BORDA_KEMENY_AGREEMENT = _chain(*_KEMENY, BORDA) + """SELECT election_id, borda_order, consensus,
       order_accuracy, winner_match
FROM compared"""

WINNER_CONFUSION_MATRIX = _chain(*_KEMENY, BORDA) + """,
classes AS (SELECT truth AS c FROM compared UNION SELECT predicted FROM compared),
counts AS (SELECT truth, predicted, count(*) AS n FROM compared GROUP BY truth, predicted)
SELECT t.c AS truth, p.c AS predicted, CAST(coalesce(n.n, 0) AS BIGINT) AS elections
FROM classes t CROSS JOIN classes p
LEFT JOIN counts n ON n.truth = t.c AND n.predicted = p.c"""

WINNER_METRICS = _chain(*_KEMENY, BORDA) + """,
classes AS (SELECT truth AS c FROM compared UNION SELECT predicted FROM compared),
per_class AS (
  SELECT c.c, coalesce(CAST(count(*) FILTER (WHERE x.truth = x.predicted) AS DOUBLE)
                       / nullif(count(x.predicted), 0), 0.0) AS precision
  FROM classes c LEFT JOIN compared x ON x.predicted = c.c GROUP BY c.c)
SELECT (SELECT count(*) FROM compared) AS elections,
       (SELECT avg(CAST(truth = predicted AS DOUBLE)) FROM compared) AS label_accuracy,
       (SELECT avg(precision) FROM per_class) AS macro_precision"""

WINNER_DISTRIBUTION = _chain(*_KEMENY) + """SELECT CAST(m AS INTEGER) AS candidates, ordering[1] AS winner,
       count(*) AS elections
FROM consensus GROUP BY m, ordering[1]"""

QUERIES = {
    "kemeny_order_scores": KEMENY_ORDER_SCORES,
    "kemeny_consensus": KEMENY_CONSENSUS,
    "borda_kemeny_agreement": BORDA_KEMENY_AGREEMENT,
    "winner_confusion_matrix": WINNER_CONFUSION_MATRIX,
    "winner_metrics": WINNER_METRICS,
    "winner_distribution": WINNER_DISTRIBUTION,
}

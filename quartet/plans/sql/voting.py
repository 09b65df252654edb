"""Reference SQL (DuckDB dialect) for the ballot-sheet jobs: completion,
rejects, reduction to seven candidates, merging, inversion and the null guard."""

from __future__ import annotations

SLOTS = [f"preference_{i}" for i in range(1, 9)]
SHEET_COLUMNS = ["sheet_row", "voters", *SLOTS, "unnamed_9", "remaining_preferences"]

_BODY = r"regexp_replace(trim(remaining_preferences), '^\[(.*)\]$', '\1')"

PARTS = f"""parts AS (
  SELECT sheet_row, voters, CAST([{", ".join(SLOTS)}] AS INTEGER[]) AS slots,
         CASE WHEN regexp_full_match({_BODY}, '\\s*[+-]?[0-9]+\\s*(,\\s*[+-]?[0-9]+\\s*)*')
              THEN list_transform(string_split({_BODY}, ','), lambda x: CAST(trim(x) AS INTEGER))
         END AS rest
  FROM ballot_sheet),
needs AS (
  SELECT *, len(list_filter(slots, lambda x: x IS NULL)) AS need FROM parts),
fillable AS (
  SELECT *, need = 0 OR (rest IS NOT NULL AND len(rest) >= need) AS ok FROM needs)"""

COMPLETED = """completed AS (
  SELECT min(sheet_row) AS sheet_row, voters, ranking FROM (
    SELECT sheet_row, voters,
           list_transform(slots, lambda x, i: CASE WHEN x IS NULL
               THEN rest[len(list_filter(slots[1:i], lambda y: y IS NULL))] ELSE x END) AS ranking
    FROM fillable WHERE ok)
  GROUP BY voters, ranking)"""

REDUCED = """reduced AS (
  SELECT sheet_row, voters,
         list_transform(ranking[1:7], lambda x: CASE WHEN x > ranking[8] THEN x - 1 ELSE x END)
           AS ranking
  FROM completed)"""

MERGED = """merged AS (
  SELECT ranking, sum(voters) AS voters, count(*) AS ballots FROM reduced GROUP BY ranking)"""


def _chain(*fragments: str) -> str:
    return "WITH " + ",\n".join(fragments) + "\n"


COMPLETE_BALLOT_SHEET = _chain(PARTS, COMPLETED) + "SELECT sheet_row, voters, ranking FROM completed"

BALLOT_SHEET_REJECTS = _chain(PARTS) + """SELECT sheet_row, CAST(need AS INTEGER) AS null_slots,
       CAST(coalesce(len(rest), 0) AS INTEGER) AS listed
FROM fillable WHERE NOT ok"""

REDUCE_TO_SEVEN_CANDIDATES = _chain(PARTS, COMPLETED, REDUCED) + "SELECT * FROM reduced"

MERGE_IDENTICAL_BALLOTS = (_chain(PARTS, COMPLETED, REDUCED, MERGED)
                           + "SELECT ranking, CAST(voters AS BIGINT) AS voters, ballots FROM merged")

INVERT_BALLOTS = _chain(PARTS, COMPLETED, REDUCED, MERGED) + """SELECT ranking,
       list_transform(generate_series(1, len(ranking)),
                      lambda c: nullif(coalesce(list_position(ranking, CAST(c AS INTEGER)), 0), 0))
         ::INTEGER[] AS ranks,
       CAST(voters AS BIGINT) AS voters
FROM merged"""

BALLOT_SHEET_NULL_PROFILE = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) - count({c}) AS nulls FROM ballot_sheet"
    for c in SHEET_COLUMNS)

QUERIES = {
    "complete_ballot_sheet": COMPLETE_BALLOT_SHEET,
    "ballot_sheet_rejects": BALLOT_SHEET_REJECTS,
    "reduce_to_seven_candidates": REDUCE_TO_SEVEN_CANDIDATES,
    "merge_identical_ballots": MERGE_IDENTICAL_BALLOTS,
    "invert_ballots": INVERT_BALLOTS,
    "ballot_sheet_null_profile": BALLOT_SHEET_NULL_PROFILE,
}

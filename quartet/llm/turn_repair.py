"""Repair of conversation structure by a parallel Viterbi search with rank convergence."""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quartet.llm.common import SPACE_CHARS, whole_text, written
from quartet.session import ship_package

#: Rows of one conversation that are searched together.
CHUNK_ROWS = 4096
DELETE_COST, REROLE_COST, INSERT_COST = 3, 2, 2

# What the kept turns so far end with.  Repaired turns read: an optional system turn, then
# pairs of user and assistant; or nothing at all.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The turn that must follow, and may be inserted, in each of these states.
EXPECTED = [USER, USER, ASSISTANT, USER]
#: Cost of completing a conversation in each state once all rows are used up.
AT_END = (0, 2 * INSERT_COST, INSERT_COST, 0)
INITIALS = "sua"
#: A row's symbol: two per initial (whole, truncated), two for other roles, one for rows that
#: must be deleted.
MUST_DELETE = 2 * len(INITIALS) + 2

CHUNKS = ("conv_id long, chunk long, positions array<long>, symbols array<int>, last boolean, "
          "right int, start int, left int, end int, edits array<string>")
REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
          "cost long, audit string, repaired_sha256 string")


class CostVectors:
    """All cost vectors that can occur, up to a constant, and the steps between them.

    A vector holds, per state, what the rest of the conversation costs at least.  Vectors
    that differ by a constant lead to the same decisions, so each is reduced by its smallest
    entry, and few remain.  ``before[v][symbol]`` is the vector in front of a row, given
    vector ``v`` behind it; ``step[v][symbol][state]`` is the row's cheapest edit, as
    letters, and the state after it.  Vector 0 stands at the end of a conversation.

    Letters: K keeps the row, D deletes it, U and A give it the role user or assistant; u
    and a insert an empty turn of that role before it.
    """

    def __init__(self):
        known = {AT_END: 0}
        self.before: list[list[int]] = []
        self.step: list[list[list[tuple[str, int]]]] = []
        queue = [AT_END]
        for behind in queue:
            before, steps = [], []
            for symbol in range(MUST_DELETE + 1):
                costs, step = self._row(symbol, behind)
                vector = tuple(cost - min(costs) for cost in costs)
                if vector not in known:
                    known[vector] = len(queue)
                    queue.append(vector)
                before.append(known[vector])
                steps.append(step)
            self.before.append(before)
            self.step.append(steps)

    @staticmethod
    def _row(symbol: int, behind: tuple) -> tuple[list[int], list[tuple[str, int]]]:
        initial, truncated = divmod(symbol, 2)

        def edits(state: int) -> Iterator[tuple[int, str, int]]:
            """Edits of the row itself, in the order of their audit letters."""
            yield DELETE_COST + behind[state], "D", state
            if symbol == MUST_DELETE:
                return
            kept = initial + SYSTEM
            if kept == EXPECTED[state] or (kept == SYSTEM and state == NOTHING):
                yield truncated + behind[kept], "K", kept
            role = EXPECTED[state]
            yield REROLE_COST + truncated + behind[role], "UA"[role - USER], role

        own = [min(cost for cost, *_ in edits(state)) for state in range(4)]
        after_insert = [INSERT_COST + own[EXPECTED[state]] for state in range(4)]
        costs = [min(own[state], after_insert[state], INSERT_COST + after_insert[EXPECTED[state]])
                 for state in range(4)]
        steps = []
        for state in range(4):
            letters = ""
            while True:
                delete, *others = edits(state)
                role = EXPECTED[state]
                if delete[0] > costs[state] == INSERT_COST + costs[role]:
                    letters, state = letters + "ua"[role - USER], role
                    continue
                _, letter, state = next(e for e in (delete, *others) if e[0] == costs[state])
                steps.append((letters + letter, state))
                break
        return costs, steps


@functools.cache
def cost_vectors() -> CostVectors:
    return CostVectors()


def search_chunk(symbols: list[int], right: int, start: int, last: bool) -> tuple[int, int, list[str]]:
    """Cost vector before the chunk, state after it, and the edits of its rows.

    ``right`` is the cost vector behind the chunk and ``start`` the state before it.
    """
    tables = cost_vectors()
    vectors = [right]
    for symbol in reversed(symbols):
        vectors.append(tables.before[vectors[-1]][symbol])
    left, edits, state = vectors.pop(), [], start
    for symbol in symbols:
        letters, state = tables.step[vectors.pop()][symbol][state]
        edits.append(letters)
    if last:
        while AT_END[state]:
            state = EXPECTED[state]
            edits[-1] += "ua"[state - USER]
    return left, state, edits


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.to_pylist()
        for row in rows:
            row["left"], row["end"], row["edits"] = search_chunk(
                row["symbols"], row["right"], row["start"], row["last"])
        yield pa.RecordBatch.from_pylist(rows, pa.schema([*batch.schema, ("left", pa.int32()), (
            "end", pa.int32()), ("edits", pa.list_(pa.string()))]))


def _symbols(rows: DataFrame) -> DataFrame:
    """The first fault of every row, and its symbol for the search."""
    seen = F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), F.col("role"), F.col("text")))
    first = rows.groupBy("conv_id", seen).agg(F.min("position").alias("position"), F.lit(True).alias("first"))
    trimmed = F.rtrim(F.col("text"), F.lit(SPACE_CHARS))
    fault = (F.when(trimmed == "", "blank").when(F.col("first").isNull(), "duplicate")
             .when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), "truncated"))
    initial = F.position(F.left("role", F.lit(1)), F.lit(INITIALS))
    other = (F.col("role") == "") | (initial == 0)
    symbol = F.when(fault.isin("blank", "duplicate"), MUST_DELETE).otherwise(
        2 * F.when(other, len(INITIALS)).otherwise(initial - 1) + F.coalesce(fault == "truncated", F.lit(False)).cast("int"))
    return rows.join(first.select("position", "first"), "position", "left").select(
        "conv_id", "position", fault.alias("fault"), symbol.alias("symbol"))


def repair_conversations(turns: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Find the cheapest edits that give every conversation a valid order of roles.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Null roles and texts are empty.  A conversation's rows are taken by turn, null first,
    then by role and text.  A row's fault is the first of: ``blank`` (no text but white
    space), ``duplicate`` (role and text seen earlier in the conversation) and
    ``truncated`` (no full stop, exclamation or question mark at the end).  Keeping a row
    is free, a new role (user or assistant) costs 2, deleting 3, inserting an empty turn 2,
    and every truncated row that stays 1.  Blank and duplicate rows must be deleted.  Roles
    count by their first letter and must read: nothing, or an optional system turn and then
    pairs of user and assistant.  Of equally cheap repairs, the one whose letters come
    first is taken.

    Returns one row per input row: ``conv_id``, ``position`` (rising within the
    conversation), ``turn``, ``role``, ``text``, ``fault``, ``audit`` (its edits: Delete,
    Insert, Keep, Rerole), ``cost``, and ``repaired``, the turns that take its place, each
    with role and text.  An empty table gives no rows.

    Conversations are cut into chunks of at most ``chunk_rows`` rows, so that one
    conversation may fill many tasks.  Each chunk is first searched as if it stood alone.
    Where a neighbour then reports another cost vector behind it, or another state
    before it, the chunk is searched again, until vectors differ only by constants.
    """
    spark = turns.sparkSession
    ship_package(spark)
    order = ["conv_id", "turn", "role"]
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                        whole_text(F.col("role")).alias("role"), whole_text(F.col("text")).alias("text"))
    rows = written(rows.repartitionByRange(*order, F.left("text", F.lit(50))).sortWithinPartitions(
        *order, "text").withColumn("position", F.monotonically_increasing_id()), "ordered_turns")
    symbols = written(_symbols(rows), "turn_symbols")
    neighbours = Window.partitionBy("conv_id").orderBy("chunk")
    chunks = (symbols.groupBy("conv_id", F.floor(F.col("position") / chunk_rows).alias("chunk"))
              .agg(F.array_sort(F.collect_list(F.struct("position", "symbol"))).alias("rows"))
              .select("conv_id", "chunk", F.col("rows.position").alias("positions"),
                      F.col("rows.symbol").alias("symbols"),
                      F.lead("chunk").over(neighbours).isNull().alias("last"),
                      F.lit(0).alias("right"), F.lit(NOTHING).alias("start")))
    searched = written(chunks.mapInArrow(_search, CHUNKS), "searched_chunks")
    given = [name for name in chunks.columns if name not in ("right", "start")]
    while True:
        told = searched.select("*", F.coalesce(F.lead("left").over(neighbours), F.lit(0)).alias("new_right"),
                               F.coalesce(F.lag("end").over(neighbours), F.lit(NOTHING)).alias("new_start"))
        stale = (F.col("right") != F.col("new_right")) | (F.col("start") != F.col("new_start"))
        if told.where(stale).isEmpty():
            break
        again = told.where(stale).select(*given, F.col("new_right").alias("right"), F.col("new_start").alias("start"))
        searched = written(again.mapInArrow(_search, CHUNKS).unionByName(
            told.where(~stale).select(*searched.columns)), "searched_chunks")
    edits = searched.select(F.explode(F.arrays_zip("positions", "edits")).alias("of")).select(
        F.col("of.positions").alias("position"), F.col("of.edits").alias("edits"))
    audit = F.translate("edits", "uaUA", "IIRR")
    stays = ~F.contains(audit, F.lit("D"))
    return rows.join(symbols.select("position", "fault"), "position").join(edits, "position").select(
        "conv_id", "position", "turn", "role", "text", "fault", audit.alias("audit"),
        (F.regexp_count(audit, F.lit("I")) * INSERT_COST + F.regexp_count(audit, F.lit("R")) * REROLE_COST
         + F.regexp_count(audit, F.lit("D")) * DELETE_COST
         + (stays & F.coalesce(F.col("fault") == "truncated", F.lit(False))).cast("int")).alias("cost"),
        _repaired(F.col("edits")).alias("repaired"))


def _repaired(edits: Column) -> Column:
    def turn(letter: Column) -> Column:
        role = (F.when(F.lower(letter) == "u", "user").when(F.lower(letter) == "a", "assistant")
                .otherwise(F.col("role")))
        return F.when(letter != "D", F.struct(
            role.alias("role"), F.when(letter.isin("u", "a"), "").otherwise(F.col("text")).alias("text")))

    return F.array_compact(F.transform(F.split(edits, ""), turn))


def repair_reports(repaired: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_conversations``: faults, edits and a digest.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbouring rows whose roles may not
    follow each other, and ``repaired_sha256`` is the digest of the repaired turns, written
    ``role:text`` on lines of their own.  Rows stream through in order; a digest can only be
    taken from the first byte to the last, so one conversation is one task's work, in
    constant memory but for its audit.
    """
    columns = ["conv_id", "position", "turn", "fault", "audit", "cost", F.left("role", F.lit(1)).alias("initial"),
               F.array_join(F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n").alias("lines"),
               F.size("repaired").alias("n_lines")]
    return repaired.select(*columns).repartition("conv_id").sortWithinPartitions(
        "conv_id", "position").mapInArrow(_report, REPORT)


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [part.split()[0] for part in REPORT.split(", ")]
    schema = pa.schema([(name, pa.string() if name in names[-2:] else pa.int64()) for name in names])
    report = None
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if report is None or report.conv_id != row["conv_id"]:
                if report is not None:
                    done.append(report.finish())
                report = _Report(row["conv_id"])
            report.add(row)
        yield pa.RecordBatch.from_pylist(done, schema)
    if report is not None:
        yield pa.RecordBatch.from_pylist([report.finish()], schema)


class _Report:
    """What is known of one conversation after some of its rows."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.counts = dict.fromkeys(["gaps", "blank", "duplicate", "truncated", "illegal", "cost"], 0)
        self.audit: list[str] = []
        self.digest = hashlib.sha256()
        self.turn = self.initial = None
        self.begun = False

    def add(self, row: dict) -> None:
        if row["fault"]:
            self.counts[row["fault"]] += 1
        if self.initial is not None and self.initial + row["initial"] not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        self.initial = row["initial"]
        if self.turn is not None:
            self.counts["gaps"] += max(0, row["turn"] - self.turn - 1)
        self.turn = row["turn"]
        self.counts["cost"] += row["cost"]
        self.audit.append(row["audit"])
        if row["n_lines"]:
            self.digest.update((("\n" if self.begun else "") + row["lines"]).encode())
            self.begun = True

    def finish(self) -> dict:
        return {"conv_id": self.conv_id, **self.counts, "audit": "".join(self.audit),
                "repaired_sha256": self.digest.hexdigest()}

"""Conversation repair against a plain search over all edits.

The conversations are made up for the tests.
"""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from quartet.llm.turn_repair import repair_conversations, repair_reports

SCHEMA = "conv_id long, turn long, role string, text string, fault string"
VALID, PREFIX = re.compile("(s?(ua)+)?"), re.compile("s?(ua)*u?")


def _faults(rows):
    seen, faults = set(), []
    for _, role, text in rows:
        text_end = text.rstrip(" \t\n\v\f\r")[-1:]
        faults.append("blank" if not text_end else "duplicate" if (role, text) in seen
                      else "truncated" if text_end not in ".!?" else None)
        seen.add((role, text))
    return faults


def _cheapest(rows, faults):
    """Cost, letters and turns of the cheapest repair, found in order of cost and letters."""
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, roles, turns = heapq.heappop(heap)
        if (i, roles[-1:]) in done:
            continue
        done.add((i, roles[-1:]))
        if i == len(rows) and VALID.fullmatch(roles):
            return cost, audit, turns
        options = [(2, "I", i, role, "") for role in ("user", "assistant")]
        if i < len(rows):
            _, role, text = rows[i]
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, roles, turns))
            if faults[i] not in ("blank", "duplicate"):
                late = faults[i] == "truncated"
                options += [(2 + late, "R", i + 1, new, text) for new in ("user", "assistant")]
                options += [(late, "K", i + 1, role, text)] if role else []
        for extra, letter, after, role, text in options:
            if PREFIX.fullmatch(roles + role[0]):
                heapq.heappush(heap, (cost + extra, audit + letter, after, roles + role[0],
                                      (*turns, f"{role}:{text}")))


@pytest.mark.parametrize("chunk_rows", [1, 3, 4096])
def test_repairs_match_a_plain_search(spark, chunk_rows):
    rng = random.Random(chunk_rows)
    texts = ["a.", "b", "c!", "", "d? ", "g", " \n"] + [f"x{i}." for i in range(20)]
    rows = [(c, rng.choice([None, *range(60)]),
             rng.choice(["user", "assistant"] * 3 + ["system", "", None, "tool"]), rng.choice([None, *texts]), "clash")
            for c in range(20) for _ in range(rng.randint(1, 50))]
    repaired = repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(3), chunk_rows)
    found = {r.conv_id: r for r in repair_reports(repaired).collect()}
    assert repaired.count() == len(rows)
    assert set(found) == {row[0] for row in rows}
    for conv_id, report in found.items():
        own = sorted(((t, role or "", text or "") for c, t, role, text, _ in rows if c == conv_id),
                     key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
        faults = _faults(own)
        cost, audit, turns = _cheapest(own, faults)
        assert (report.cost, report.audit) == (cost, audit)
        assert report.repaired_sha256 == hashlib.sha256("\n".join(turns).encode()).hexdigest()
        assert [report.blank, report.duplicate, report.truncated] == [
            faults.count(name) for name in ("blank", "duplicate", "truncated")]
        numbers = {t for t, *_ in own if t is not None}
        assert report.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert report.illegal == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(own, own[1:]))


def test_one_long_conversation(spark):
    """Every turn is right but for a missing first one, over many chunks and tasks."""
    rows = [(1, i, ("assistant", "user")[i % 2], f"Turn {i}.", None) for i in range(20_000)]
    report, = repair_reports(repair_conversations(spark.createDataFrame(rows, SCHEMA), 500)).collect()
    assert (report.cost, report.illegal, len(report.audit)) == (4, 0, 20_002)


def test_empty_table(spark):
    assert repair_reports(repair_conversations(spark.createDataFrame([], SCHEMA))).count() == 0

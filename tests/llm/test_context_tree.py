"""The text scorer's tree against a plain recursive one.  All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from quartet.llm import context_tree
from quartet.llm.context_tree import DEPTH, score_documents


def decisions(text: str):
    """Each bit of a coded text with its place in the byte and its context, last byte first."""
    coded = b" ".join([*text.encode().lower().split(), b"\n"])
    for at, byte in enumerate(coded):
        for k in range(8):
            yield (byte | 256) >> (8 - k), coded[max(0, at - DEPTH):at][::-1], byte >> (7 - k) & 1


def plain_scorer(training: list[str]):
    """Context-tree weighting written down as its definition says, one node at a time."""
    counts = defaultdict(lambda: [0, 0])
    below = defaultdict(set)
    for text in training:
        for place, context, bit in decisions(text):
            padded = context + b"\0" * (DEPTH - len(context))
            for depth in range(DEPTH + 1):
                counts[place, padded[:depth]][bit] += 1
                if depth:
                    below[place, padded[:depth - 1]].add((place, padded[:depth]))
    estimates, weighted = {}, {}
    for node in sorted(counts, key=lambda node: -len(node[1])):
        zeros, ones = counts[node]
        estimates[node] = (math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5)
                           - math.lgamma(zeros + ones + 1) - math.log(math.pi))
        deeper = sum(weighted[child] for child in below[node])
        high = max(estimates[node], deeper)
        weighted[node] = estimates[node] if len(node[1]) == DEPTH else high + math.log(
            (math.exp(estimates[node] - high) + math.exp(deeper - high)) / 2)

    def one_next(place, context, depth=0):
        node = place, context[:depth]
        if node not in counts:
            return None
        zeros, ones = counts[node]
        own = (ones + 0.5) / (zeros + ones + 1)
        deeper = one_next(place, context, depth + 1) if depth < DEPTH else None
        if deeper is None:
            return own
        stop = math.exp(estimates[node] - weighted[node]) / 2
        return stop * own + (1 - stop) * deeper

    def score(text: str) -> float:
        total = 0.0
        for place, context, bit in decisions(text):
            one = one_next(place, context + b"\0" * (DEPTH - len(context)))
            one = 0.5 if one is None else one
            total += math.log10(one if bit else 1 - one)
        return total

    return score


@pytest.mark.parametrize("block_bytes", [16 << 20, 300])
def test_scores_equal_a_plain_context_tree(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(context_tree, "BLOCK_BYTES", block_bytes)
    rng = random.Random(3)
    words = ["tree", "Trees", "context", "contextual", "é", "日本", "of", "the", "therefore"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 40))) for _ in range(40)]
    texts += [texts[0], texts[0], "", None, "unseen Ω", "the " * 3000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    score = plain_scorer([text or "" for i, text in enumerate(texts) if i % 3])
    found = {r.doc_id: r.score for r in score_documents(docs, F.col("doc_id") % 3 == 0).collect()}
    assert found == pytest.approx({i: score(text or "") for i, text in enumerate(texts)}, rel=1e-6)


def test_trees_may_be_built_in_any_runs(monkeypatch):
    keys, n = context_tree.gram_counts([b"one tree and another tree\n", b"other trees\n"], [True, False])
    sizes = []
    for size in (1 << 17, 3):
        monkeypatch.setattr(context_tree, "TREE_GRAMS", size)
        runs = list(context_tree._trees(keys))
        sizes.append(len(runs))
        assert [k for run in runs for k in keys[run]] == list(keys)
        ends = [(keys[run][0] >> np.uint64(40), keys[run][-1] >> np.uint64(40)) for run in runs]
        assert all(last < first for (_, last), (first, _) in zip(ends, ends[1:]))
    assert sizes[0] == 1 and sizes[1] > 5


def test_tallies_add_up_in_any_ranges(monkeypatch):
    rng = np.random.default_rng(1)
    lists = [np.unique(rng.integers(0, 500, 300).astype(np.uint64), return_counts=True) for _ in range(9)]
    expected = Counter()
    for keys, n in lists:
        expected.update(dict(zip(keys.tolist(), n.tolist())))
    for size in (1 << 18, 7):
        monkeypatch.setattr(context_tree, "MERGED_KEYS", size)
        tally = context_tree.Tally()
        for keys, n in lists:
            tally.add(keys, n)
        keys, n = tally.sums()
        assert list(zip(keys.tolist(), n.tolist())) == sorted(expected.items())


def test_blocks_of_many_parts_are_scored_in_linear_time(monkeypatch):
    monkeypatch.setattr(context_tree, "PART_BYTES", 100)
    rng = random.Random(6)
    texts = [bytes(rng.choices(b"abcdefghij ", k=100)) + b"\n" for _ in range(4000)]
    asked, start = [], time.perf_counter()
    scores = context_tree.text_logs(texts, lambda keys: asked.append(keys) or (keys & np.uint64(0xFF)).astype(float))
    assert time.perf_counter() - start < 20
    assert scores == [sum(text) for text in texts]
    assert len(asked) == 1 and (np.diff(asked[0]) > 0).all()


def test_packed_arrays_come_back():
    for values in (np.arange(0, 1 << 40, 1 << 33, dtype=np.uint64), np.float32([-1.5, 0.1]), np.zeros(1)):
        assert (context_tree.unpack(context_tree.pack(values), values.dtype) == values).all()


def test_longer_contexts_beat_single_tokens(spark):
    """Held-out sentences whose words repeat only in a fixed order."""
    rng = random.Random(4)
    phrases = ["".join(rng.choices("abcdefgh", k=5)) + " " + "".join(rng.choices("abcdefgh", k=5))
               for _ in range(200)]
    docs = spark.createDataFrame(
        [(i, " ".join(rng.choices(phrases, k=60))) for i in range(200)], "doc_id long, text string")
    total = score_documents(docs, F.col("doc_id") % 5 == 0).where("held_out").agg(
        F.sum("score"), F.sum("base_score")).first()
    assert total[0] > 0.9 * total[1]

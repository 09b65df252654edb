"""Training-data operators against brute force, round trips and odd rows.

All texts, turns and pages here are made up for the tests.
"""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quartet.llm.chat_format import conversation_digests, format_conversations
from quartet.llm import packing, pairwise_quality
from quartet.llm.common import repeat_documents, split_by_ids
from quartet.llm.context_tree import score_documents
from quartet.llm.decision_list import apply_quality_rules
from quartet.llm.exact_dedup import mark_exact_duplicates
from quartet.llm.html_text import main_text
from quartet.llm.packing import HarmonicPacker
from quartet.llm.pairwise_quality import classify_quality, preference_pairs

SCHEMA = "doc_id long, text string, source string, words string, n long"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(300)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(20, 150))) for _ in range(40)]
    for text in texts[:12]:  # near copies with a few changed words
        words = text.split()
        for at in rng.sample(range(len(words)), 2):
            words[at] = "changed"
        texts.append(" ".join(words))
    texts += [texts[0].upper(), texts[1], "", None, " \n\t", "one", "two words", "one"]
    return [(i, text, [None, "a", "b"][i % 3], "clash", None) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_exact_copies(docs, rows):
    groups = {}
    for i, text, *_ in rows:
        groups.setdefault("".join(c.lower() if c.isascii() else c for c in text or ""), []).append(i)
    expected = {i: (max(ids), len(ids)) for ids in groups.values() for i in ids}
    found = {r.doc_id: (r.keep_id, r.group_size) for r in mark_exact_duplicates(docs).collect()}
    assert found == expected


def test_context_tree_counts_and_probabilities(docs, rows):
    found = score_documents(docs, F.col("doc_id") % 4 == 0).collect()
    assert len(found) == len(rows)
    assert all(r.score < 0 and r.n_tokens == len((t or "").split()) + 1
               for r in found for t in [rows[r.doc_id][1]])
    train = Counter(w for i, t, *_ in rows if i % 4 for w in (t or "").lower().split())
    assert {r.train_tokens for r in found} == {
        sum(train.values()) + sum(1 for i, *_ in rows if i % 4)}


def test_chat_round_trip(spark):
    hard = ["\\</turn>", "a\n</turn>\n<turn>user\nb", "</turn>", "x\\", "", None, "\n", "%0A"]
    turns = spark.createDataFrame(
        [(i % 2, i, role, text) for i, text in enumerate(hard) for role in ("assistant", None, "a\nb%")],
        "conv_id long, turn long, role string, text string")
    found = conversation_digests(format_conversations(turns)).collect()
    assert all(r.identical for r in found) and sum(r.n_turns for r in found) == 3 * len(hard)


def test_packing_places_every_id_once():
    rng = np.random.default_rng(3)
    packer, texts = HarmonicPacker(64, 0), {}
    for i, n in enumerate([1, 64, 65, 200, *rng.integers(1, 150, 300)]):
        texts[i] = rng.integers(0, 9, n).astype("<u4").tobytes()
        packer.add(i, texts[i])
    packer.finish()
    pieces = packer.take().to_pylist()
    back, used = dict.fromkeys(texts, b""), Counter()
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["start"])):
        assert len(back[p["doc_id"]]) == 4 * p["start"]
        back[p["doc_id"]] += p["ids"]
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert used[p["sequence_id"]] == p["offset"]
        used[p["sequence_id"]] += p["length"]
    assert back == texts and max(used.values()) <= 64


def test_quality_without_labels(docs, rows):
    labels = docs.sparkSession.createDataFrame([], "doc_id long, quality int")
    kept = apply_quality_rules(docs, labels).collect()
    assert all(r.kept != r.base_failed for r in kept) and len(kept) == len(rows)
    scored = classify_quality(docs, labels, F.lit(False)).collect()
    assert {r.score for r in scored} == {0.5}


def test_quality_pairs_hold_every_labelled_text(spark, monkeypatch):
    monkeypatch.setattr(pairwise_quality, "LEAST_PAIRS", 1)
    rows = spark.createDataFrame([(i, int(i % 4 == 0), [i]) for i in range(25_000)],
                                 "doc_id long, quality int, bins array<int>")
    pairs = preference_pairs(rows, 6250, 18_750)
    better, worse = ({r[0] for r in pairs.select(F.col(name)[0]).distinct().collect()} for name in ("better", "worse"))
    assert better == set(range(0, 25_000, 4)) and worse == set(range(25_000)) - better
    assert pairs.count() == pairs.distinct().count() == 5 * 18_750


def test_quality_is_learned_from_labels(spark):
    """Made-up texts: bad ones shout."""
    docs = spark.createDataFrame([(i, "some words stand here" + "!" * (i % 3) * 2) for i in range(90)],
                                 "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("quality"))
    found = classify_quality(docs, labels, F.col("doc_id") < 30).collect()
    assert all(r.predicted == (r.doc_id % 3 == 0) and 0 < r.score < 1 for r in found) and len(found) == 90


def test_main_text_leaves_furniture_out():
    page = ("<html><head><title>t</title></head><body><div class='cookie-notice'>We use cookies</div>"
            "<nav><a href=x>Home</a></nav><div id=content><h1>Title</h1><p>First &amp; long, with commas, "
            "and words.<p>Second<br>part</p></div><div class=comments><p>Nice, very nice, I agree</p></div>"
            "<footer>end</footer>")
    assert main_text(page) == "Title\n\nFirst & long, with commas, and words.\n\nSecond part"
    assert main_text("") == main_text("<script>x</script>") == ""


@pytest.mark.parametrize("start, end", [
    ("<div class='content-sidebar-wrap'>", "</div>"), ("<div class='has-sidebar'>", "</div>"),
    ("<form action=x>", "</form>"), ("<form><div class='has-sidebar'>", "</div></form>"),
    ("<div id='post-with-comments'>", "</div>")])
@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_main_text_inside_wrappers_named_like_furniture(start, end, tag):
    page = (f"<body><header><p>Site name</p></header>{start}<div class=sidebar><p>Read this, too</p></div>"
            f"<{tag}><h1>Title</h1><p>First, long, with commas, and words.</p><p>Second, part</p></{tag}>"
            f"<div class=comments><p>Nice, very nice</p></div>{end}<footer><p>end</p></footer>")
    assert main_text(page) == "Title\n\nFirst, long, with commas, and words.\n\nSecond, part"


def test_main_text_leaves_longer_furniture_out():
    talk = "<p>Nice, very nice, I agree, and so on, as ever</p>" * 30
    article = ["Shorter, but whole, with commas, and words."] * 5
    for name in ("comments", "cookie-notice", "sidebar"):
        assert main_text(f"<div id=content><h1>Title</h1><p>{'<p>'.join(article)}</div>"
                         f"<div class={name}>{talk}</div>") == "\n\n".join(["Title", *article])


def test_documents_repeat_as_often_as_asked(spark):
    ids = [*range(3000), 7, None]
    docs = spark.createDataFrame([(i, f"text {i}", "clash") for i in ids],
                                 "doc_id long, text string, copies string")
    copies = spark.createDataFrame([(i, (i or 0) % 4 if i is not None else 2) for i in ids],
                                   "doc_id long, copies int")
    repeated = repeat_documents(docs, copies)
    assert repeated.columns == docs.columns
    expected = Counter()
    for i in ids:
        expected[i] += 2 if i is None else i % 4
    assert Counter(r["doc_id"] for r in repeated.collect()) == +expected


def test_split_by_ids_loses_no_document(spark):
    docs = spark.createDataFrame([(i, str(i)) for i in [None, -5, *range(3000)]],
                                 "doc_id long, id_map string")
    ids = docs.where("doc_id % 7 = 0 OR doc_id = -5").select("doc_id")
    maybe, others = ([tuple(r) for r in part.collect()] for part in split_by_ids(docs, ids.distinct()))
    assert {r.doc_id for r in ids.collect()} <= {i for i, _ in maybe} and len(maybe) < 700
    assert (None, "None") in others and len(maybe) + len(others) == 3002


def test_packing_encodes_few_documents_at_a_time():
    batch = pa.record_batch([pa.array(range(2500)), pa.array([None] + ["a b"] * 2499)], ["doc_id", "text"])
    portions = list(packing._portions(iter([batch])))
    assert max(len(texts) for _, texts in portions) == packing.PORTION_ROWS
    assert [i for ids, _ in portions for i in ids] == list(range(2500))
    assert [t for _, texts in portions for t in texts] == [""] + ["a b"] * 2499

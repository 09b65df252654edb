"""Token alignment against a plain alignment of whole texts, one text at a time.

The texts are made up for the tests.
"""

from __future__ import annotations

import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from quartet.llm.jobs import tokenizer_file
from quartet.llm.token_alignment import TokenizerPair, align_tokenizers

PATHS = [tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")]
HARD = ["<|endoftext|> x </s>", "a\r\nb c\r", "  lead", "trail  \n ", "tab\tb \t c", "x▁y z", "é漢字🙂 \x00b",
        "it's  'll", "a b 　 c\x1cd e", " \n\n a", "  \n b", "a\r \nb\r;\r x", "same", "same", "", None, " "]


def _ends(sizes):
    total, ends = 0, []
    for size in sizes:
        total += size
        ends.append(total)
    return ends


def _plain_groups(text, tokenizers, a_tokenizer, b_tokenizer):
    """Groups of whole-text tokens, or none where bytes differ."""
    a = a_tokenizer.encode(" " + text, add_special_tokens=False).ids
    b = b_tokenizer.encode(text)
    a_tokens, b_tokens = [tokenizers.a_bytes[i] for i in a], [tokenizers.b_bytes[i] for i in b]
    if not b"".join(a_tokens) == b"".join(b_tokens) == (" " + text).encode():
        return []
    a_ends, b_ends = _ends(map(len, a_tokens)), _ends(map(len, b_tokens))
    groups, before = [], 0
    for end in sorted(set(a_ends) & set(b_ends)):
        groups.append(tuple([i for i, e in zip(ids, ends) if before < e <= end]
                            for ids, ends in ((a, a_ends), (b, b_ends))))
        before = end
    return groups


@pytest.mark.parametrize("block_chars", [40, 10_000_000])
def test_alignment_matches_whole_texts(spark, block_chars):
    rng = random.Random(4)
    letters = "aabcdeeé ,.\n"
    texts = HARD + ["".join(rng.choices(letters, k=rng.randint(5, 200))) for _ in range(30)]
    texts.append(" ".join(rng.choices(["thing", "reading", "unbelievable"], k=1_000)))
    rows = [(i, text, "clash", 1) for i, text in enumerate(texts)]
    found = align_tokenizers(spark.createDataFrame(rows, "doc_id long, text string, block string, a int"),
                             *PATHS, block_chars).collect()
    a_tokenizer = Tokenizer.from_file(PATHS[0])
    a_tokenizer.encode_special_tokens = True
    plain = TokenizerPair(*PATHS), a_tokenizer, SentencePieceProcessor(model_file=PATHS[1])
    groups = {i: _plain_groups(text, *plain) if text else [] for i, text, *_ in rows}
    links = {i: [(a, b) for left, right in of for a in left for b in right] for i, of in groups.items()}
    counts = Counter(pair for of in links.values() for pair in set(of))
    best = {a: max(n for (x, _), n in counts.items() if x == a) for a in {a for a, _ in counts}}
    assert len(found) == len(rows)
    for row in found:
        own, pairs = groups[row.doc_id], links[row.doc_id]
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (
            sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own), len(pairs))
        assert row.n_best == sum(counts[pair] == best[pair[0]] for pair in pairs)
        assert row.count_sum == sum(counts[pair] for pair in pairs)
        assert row.groups == ";".join("|".join(",".join(map(str, side)) for side in group) for group in own)
    assert not groups[HARD.index("x▁y z")]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert align_tokenizers(docs, *PATHS).count() == 0

"""Token counts against all spellings of short words and the tokenizer's own counts.

All texts are made up for the tests.
"""

from __future__ import annotations

import itertools
import random

import pytest
from sentencepiece import SentencePieceProcessor

from quartet.llm.jobs import tokenizer_file
from quartet.llm.token_counts import MARK, UnigramPieces, count_tokens, learn_pieces, pre_tokens

SCHEMA = "doc_id long, text string, n_tokens string"
TEXTS = ["The USA and NASA", "the usa and nasa", "a\n\n  b\t c ", "def f(x):\n        return x",
         "é漢🙂", " ", "\n", f"{MARK}x {MARK}", "", None, "one", "one", "x" * 50_000,
         "word " * 20_000]


@pytest.fixture(scope="module")
def path():
    return tokenizer_file("piece_bpe_32k.model")


def shortest_likeliest(word, scores, byte_scores):
    """Try every way to cut the word."""
    found = []
    for cuts in itertools.product([False, True], repeat=len(word) - 1):
        ends = [i + 1 for i, cut in enumerate(cuts) if cut] + [len(word)]
        score = pieces = 0
        for start, end in zip([0, *ends], ends):
            piece = word[start:end]
            if piece in scores:
                score, pieces = score + scores[piece], pieces + 1
            elif len(piece) == 1:
                score += sum(byte_scores[b] for b in piece.encode())
                pieces += len(piece.encode())
            else:
                break
        else:
            found.append((score, -pieces))
    return -max(found)[1]


def test_shared_prefixes_count_like_all_spellings():
    rng = random.Random(3)
    for _ in range(20):
        words = {"".join(rng.choices("abcé", k=rng.randint(1, 9))) for _ in range(60)}
        scores = {"".join(rng.choices("abc", k=rng.randint(1, 4))): -rng.randint(1, 9)
                  for _ in range(25)}
        byte_scores = [-rng.randint(3, 12) for _ in range(256)]
        assert UnigramPieces(scores, byte_scores).count(words) == {
            word: shortest_likeliest(word, scores, byte_scores) for word in words}


def test_no_piece_crosses_a_cut(path):
    tokenizer = SentencePieceProcessor(model_file=path)
    assert all(len(pre_tokens(piece.replace(MARK, " "))) == 1
               for piece in map(tokenizer.id_to_piece, range(259, tokenizer.get_piece_size())))
    for text in filter(None, TEXTS):
        assert "".join(pre_tokens(text)) == MARK + text.replace(" ", MARK)


def test_counts_of_whole_texts(spark, path):
    docs = spark.createDataFrame([(i, text, "clash") for i, text in enumerate(TEXTS)], SCHEMA)
    found = {r.doc_id: (r.n_words, r.n_tokens) for r in count_tokens(docs, path).collect()}
    pieces = learn_pieces(docs, path)
    for i, text in enumerate(TEXTS):
        words = pre_tokens(text or "")
        alone = sum(pieces.count([word])[word] for word in words)
        assert found[i] == (len((text or "").encode().split()), alone)
    assert count_tokens(docs.limit(0), path).count() == 0


def test_counts_are_near_those_of_the_tokenizer(spark, sf_small, path):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    encode = SentencePieceProcessor(model_file=path).encode
    own = sum(len(encode(row.text or "")) for row in docs.select("text").collect())
    learned = sum(row.n_tokens for row in count_tokens(docs, path).collect())
    assert 0.9 * own < learned < 1.02 * own

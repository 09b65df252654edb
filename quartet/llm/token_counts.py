"""Token counts of whole texts under a unigram model of a tokenizer's pieces."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartet.llm.common import whole_text
from quartet.llm.word_tokens import text_slices
from quartet.session import ship_package

#: Stands for a space inside pieces.
MARK = "▁"
#: Pieces hold marks only at their start and no line break, so none crosses these cuts.
PRE_TOKENS = re.compile(rf"{MARK}*[^{MARK}\n]+|{MARK}+|\n")
#: Scores are whole numbers of this part of a natural logarithm, so that sums are exact.
SCORE_UNIT = 1e-6
#: Characters of pre-tokens that a task remembers before it starts afresh.
KEPT_CHARS = 8_000_000


class UnigramPieces:
    """Pieces with scores; a character without a piece is spelled in UTF-8 bytes."""

    def __init__(self, scores: dict[str, int], byte_scores: list[int]):
        self._scores, self._byte_scores = scores, byte_scores
        self._longest = max(map(len, scores), default=1)

    def count(self, pre_tokens: Iterable[str]) -> dict[str, int]:
        """How many pieces the likeliest spelling of each pre-token has.

        Equally likely spellings count as the shortest.  In sorted order the pre-tokens
        visit their trie branch by branch, so only the forward scores of the current
        branch are held, and a prefix is scored once for all pre-tokens that share it.
        """
        counts, last = {}, ""
        branch = [(0, 0)]  # per prefix: score and minus the number of pieces
        for word in sorted(pre_tokens):
            shared = 0
            for a, b in zip(last, word):
                if a != b:
                    break
                shared += 1
            del branch[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                branch.append(self._forward(word, end, branch))
            counts[word] = -branch[-1][1]
            last = word
        return counts

    def _forward(self, word: str, end: int, branch: list[tuple[int, int]]) -> tuple[int, int]:
        known = self._scores.get
        best = None
        for start in range(max(0, end - self._longest), end):
            score = known(word[start:end])
            if score is not None:
                before = branch[start]
                spelled = (before[0] + score, before[1] - 1)
                if best is None or spelled > best:
                    best = spelled
        if known(word[end - 1]) is None:
            spelling = word[end - 1].encode()
            score, pieces = branch[end - 1]
            spelled = (score + sum(map(self._byte_scores.__getitem__, spelling)),
                       pieces - len(spelling))
            best = spelled if best is None else max(best, spelled)
        return best


def pre_tokens(text: str) -> list[str]:
    """Cut a text, which gets a space in front, where no piece can cross; empty texts have none."""
    return PRE_TOKENS.findall(MARK + text.replace(" ", MARK)) if text else []


def learn_pieces(docs: DataFrame, model_path: str) -> UnigramPieces:
    """Score a sentencepiece file's pieces by how often they occur in all ``docs``.

    The file must be of the kind with byte pieces.  Every piece counts once more than it
    occurs.  Only one count per piece of the vocabulary reaches Spark's driver.
    """
    from sentencepiece import SentencePieceProcessor

    raw = Path(model_path).read_bytes()
    model = docs.sparkSession.sparkContext.broadcast(raw)

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = SentencePieceProcessor(model_proto=model.value)
        total = np.zeros(tokenizer.get_piece_size(), np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                total += np.bincount(np.array(tokenizer.encode(text), np.int64), minlength=len(total))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["piece", "n"])

    rows = docs.select(whole_text(F.col("text"))).mapInArrow(
        occurrences, "piece long, n long").groupBy("piece").agg(F.sum("n").alias("n")).collect()
    tokenizer = SentencePieceProcessor(model_proto=raw)
    counts = np.ones(tokenizer.get_piece_size())
    counts[[row["piece"] for row in rows]] += [row["n"] for row in rows]
    scores = np.rint(np.log(counts / counts.sum()) / SCORE_UNIT).astype(int).tolist()
    pieces, byte_scores = {}, [0] * 256
    for i, score in enumerate(scores):
        piece = tokenizer.id_to_piece(i)
        if tokenizer.is_byte(i):
            byte_scores[int(piece[3:-1], 16)] = score
        elif not (tokenizer.is_control(i) or tokenizer.is_unknown(i) or tokenizer.is_unused(i)):
            pieces[piece] = score
    return UnigramPieces(pieces, byte_scores)


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Count the tokens of whole texts under a unigram model learned from the same texts.

    The tokens are pieces of the sentencepiece file ``model_path``, which is read on
    Spark's driver only; :func:`learn_pieces` scores them.  A text's tokens are those of
    its likeliest spelling, without start or end tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Texts are taken as
    they are, with their capitals, line breaks and repeated spaces, and at any length.
    Null and empty texts have no tokens.  Returns ``doc_id``, ``n_words`` and
    ``n_tokens``, one row per input row, repeated rows included; an empty table gives no
    rows.  No text is shuffled.
    """
    spark = docs.sparkSession
    ship_package(spark)
    learned = spark.sparkContext.broadcast(learn_pieces(docs, model_path))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, known, kept_chars = learned.value, {}, 0
        for batch in batches:
            texts = batch.column(1).to_pylist()
            n_tokens = []
            for part in text_slices(texts, KEPT_CHARS // 4):
                cut = [pre_tokens(text) for text in texts[part]]
                if kept_chars > KEPT_CHARS:
                    known, kept_chars = {}, 0
                new = set().union(*cut).difference(known)
                known.update(pieces.count(new))
                kept_chars += sum(map(len, new))
                n_tokens += [sum(map(known.__getitem__, words)) for words in cut]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0),
                 pa.array([len(text.encode().split()) for text in texts], pa.int64()),
                 pa.array(n_tokens, pa.int64())],
                ["doc_id", "n_words", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), whole_text(F.col("text"))).mapInArrow(
        count, "doc_id long, n_words long, n_tokens long")

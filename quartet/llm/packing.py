"""Packing token ids into fixed-length training sequences by harmonic classes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from quartet.llm.word_tokens import ID_TYPE, shared_tokenizer, text_slices
from quartet.session import ship_package

#: Rests shorter than this are not given a class of their own.
SHORTEST_CLASS_PIECE = 64
#: Documents are encoded in portions of at most this many rows and about this many characters.
PORTION_ROWS, PORTION_CHARS = 1000, 2_000_000
SCHEMA = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")


class HarmonicPacker:
    """Fills sequences of ``capacity`` tokens, one worker on its own.

    Class ``k`` takes pieces of ``capacity // k`` tokens and puts exactly ``k`` of
    them into each sequence, so a piece's place follows from its length alone.  A
    document is cut into the largest class pieces that fit.  Short rests and the
    pieces of sequences that stay incomplete are laid end to end at the close; the
    last of those sequences is cut at powers of two, which need no padding.
    """

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity = capacity
        self.sequence = first_sequence
        self.open: dict[int, list[tuple]] = {}
        self.rest: list[tuple] = []
        self.placed: list[tuple] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        total = len(ids) // ID_TYPE.itemsize
        start = 0
        while total - start >= min(SHORTEST_CLASS_PIECE, self.capacity):
            k = -(-self.capacity // (total - start))
            length = self.capacity // k
            bin_ = self.open.setdefault(k, [])
            bin_.append(self._piece(doc_id, ids, start, length, total))
            start += length
            if len(bin_) == k:
                self._close(self.open.pop(k))
        if start < total:
            self.rest.append(self._piece(doc_id, ids, start, total - start, total))

    def finish(self) -> None:
        pieces = self.rest + [p for k in sorted(self.open) for p in self.open[k]]
        left = sum(piece[2] for piece in pieces)
        room, current = 0, []
        for doc_id, start, length, ids, total in pieces:
            done = 0
            while done < length:
                if room == 0:
                    room = self.capacity if left >= self.capacity else 1 << (left.bit_length() - 1)
                take = min(room, length - done)
                current.append(self._piece(doc_id, ids, done, take, total, start + done))
                done, room, left = done + take, room - take, left - take
                if room == 0:
                    self._close(current)
                    current = []
        self.open, self.rest = {}, []

    @staticmethod
    def _piece(doc_id, ids, at, length, total, start=None) -> tuple:
        size = ID_TYPE.itemsize
        return (doc_id, at if start is None else start, length,
                ids[size * at:size * (at + length)], total)

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for piece in pieces:
            self.placed.append((*piece, self.sequence, offset))
            offset += piece[2]
        self.sequence += 1

    def take(self) -> pa.RecordBatch:
        names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        columns = list(zip(*self.placed)) or [[]] * len(names)
        self.placed = []
        return pa.RecordBatch.from_arrays(
            [pa.array(column, pa.binary() if name == "ids" else pa.int64())
             for name, column in zip(names, columns)], names)


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int | None], list[str]]]:
    """Ids and texts of a few documents at a time, which keeps a worker's memory small."""
    for batch in batches:
        for start in range(0, batch.num_rows, PORTION_ROWS):
            ids, texts = (column.to_pylist() for column in batch.slice(start, PORTION_ROWS).columns)
            texts = [text or "" for text in texts]
            for some in text_slices(texts, PORTION_CHARS):
                yield ids[some], texts[some]


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048,
                   end_id: int = 1) -> DataFrame:
    """Tokenize whole documents and pack every id into exactly one sequence.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Each text's
    ids are followed by ``end_id``; null and empty texts are that one id.  Documents
    longer than ``capacity`` fill sequences of their own first.  Repeated rows are
    packed once each.  Returns one row per piece: ``doc_id``, ``start`` (ids of the
    document before it), ``length``, ``ids`` (little-endian unsigned 32-bit),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.  Sequences shorter
    than ``capacity`` are to be padded to it, unless their length is a power of two.
    An empty table gives no rows.

    Every task packs its own documents; nothing is shuffled.  ``tokenizer_path`` must
    be readable on every executor.
    """
    ship_package(docs.sparkSession)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = shared_tokenizer(tokenizer_path)
        end = np.array([end_id], dtype=ID_TYPE).tobytes()
        packer = HarmonicPacker(capacity, TaskContext.get().partitionId() << 33)
        for ids, texts in _portions(batches):
            for doc_id, encoded in zip(ids, tokenizer.encode(texts)):
                packer.add(doc_id, encoded + end)
            yield packer.take()
        packer.finish()
        yield packer.take()

    return docs.selectExpr("cast(doc_id as long) AS doc_id", "text").mapInArrow(pack, SCHEMA)

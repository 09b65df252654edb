"""Alignment of two tokenizers' tokens over the same texts, by pointer jumping."""

from __future__ import annotations

import functools
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quartet.llm.common import written
from quartet.session import ship_package

#: A piece of text that both tokenizers cut off from its neighbours: white space and what
#: follows it, up to the next space or line feed.
CHUNK = re.compile(r"\s*\S+(?:[^\S \n]\s*\S*)*|\s+")
#: Texts are aligned in blocks of about this many characters.
BLOCK_CHARS = 6_000_000
#: Distinct chunks that are encoded and aligned at once.
PART_CHUNKS = 30_000
BLOCK_SCHEMA = (
    "block long, doc_ids array<long>, doc_chunks binary, codes binary, chunk_numbers binary, "
    "chunk_links binary, link_pairs binary, link_times binary, chunk_groups binary, "
    "groups binary, a array<int>, b array<int>, docs array<int>")
RESULT_SCHEMA = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, "
                 "count_sum long, groups string")


class TokenizerPair:
    """Tokenizer A (byte-level BPE) and tokenizer B (sentencepiece) side by side.

    Both give every token's id and bytes.  Strings of special tokens are plain text.
    """

    def __init__(self, a_path: str, b_path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self._a = Tokenizer.from_file(a_path)
        self._a.encode_special_tokens = True
        shown = _shown_bytes()
        self.a_bytes = _by_id({i: bytes(shown.get(c, 63) for c in token)
                               for token, i in self._a.get_vocab().items()})
        self._b = SentencePieceProcessor(model_file=b_path)
        self.b_bytes = [_piece_bytes(self._b.id_to_piece(i)) for i in range(self._b.get_piece_size())]
        self.a_sizes = np.array([len(t) for t in self.a_bytes])
        self.b_sizes = np.array([len(t) for t in self.b_bytes])

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of A and B for a text that starts with white space.

        None where the bytes of either tokenizer's tokens are not those of the text.
        """
        raw = text.encode()
        a = self._a.encode_batch_fast([text], add_special_tokens=False)[0].ids
        # B puts a space before every text.  It goes before a letter that is cut off again.
        b = self._b.encode("x" + text)
        if b"".join(map(self.b_bytes.__getitem__, b)) != b" x" + raw:
            return None
        head = 1 if self.b_bytes[b[0]] == b" x" else 2
        if b"".join(map(self.a_bytes.__getitem__, a)) != raw:
            return None
        return np.array(a, np.int64), np.array(b[head:], np.int64)


def _shown_bytes() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary.

    Printable bytes stand for themselves; the others follow in order from U+0100.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _by_id(tokens: dict[int, bytes]) -> list[bytes]:
    return [tokens.get(i, b"") for i in range(max(tokens) + 1)]


def _piece_bytes(piece: str) -> bytes:
    if re.fullmatch(r"<0x[0-9A-F]{2}>", piece):
        return bytes([int(piece[3:5], 16)])
    return piece.replace("▁", " ").encode()


@functools.cache
def _tokenizer_pair(a_path: str, b_path: str) -> TokenizerPair:
    return TokenizerPair(a_path, b_path)


def group_ends(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token of A and of B, the byte offset at which its group ends.

    Both arrays hold where tokens end, rising to the same last offset.  Every token points
    to the overlapping token of the other side that reaches farthest right, or to itself
    where none reaches farther.  Successors are doubled until nothing changes; every token
    then points to the last token of its group.
    """
    n = len(a_ends)
    ends = np.concatenate([a_ends, b_ends])
    successor = np.concatenate([n + np.searchsorted(b_ends, a_ends), np.searchsorted(a_ends, b_ends)])
    own = np.arange(len(ends))
    last = (own >= n) & (ends[successor] == ends)
    successor[last] = own[last]
    while True:
        farther = successor[successor]
        if np.array_equal(farther, successor):
            return ends[successor[:n]], ends[successor[n:]]
        successor = farther


def _starts(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)])


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges (start, size), one range after the other."""
    return np.repeat(starts - _starts(sizes)[:-1], sizes) + np.arange(sizes.sum())


class AlignedChunks:
    """Tokens, groups and links of distinct chunks of text, as flat arrays.

    ``numbers`` has a row per chunk: tokens of A, tokens of B, groups, links, and whether
    the chunk could be encoded.  ``links`` says where each chunk's links begin; a link has a
    pair (an index into the distinct id pairs ``a``, ``b``) and ``times``, how often it
    occurs in the chunk.  ``groups`` is the text of all groups, each closed by ``;``, and ``group_sizes`` the length of each chunk's part of it.
    """

    def __init__(self, chunks: list[str], tokenizers: TokenizerPair):
        self.count = len(chunks)
        self._tokenizers = tokenizers
        found = list(self._encode(chunks, 0))
        sizes = np.zeros(self.count, np.int64)
        for first, size, _ in found:
            sizes[first:first + len(size)] = size
        a = np.concatenate([ids[0] for *_, ids in found] or [np.zeros(0, np.int64)])
        b = np.concatenate([ids[1] for *_, ids in found] or [np.zeros(0, np.int64)])
        a_ends, b_ends = np.cumsum(tokenizers.a_sizes[a]), np.cumsum(tokenizers.b_sizes[b])
        chunk_ends = np.cumsum(sizes)
        a_group, b_group = group_ends(a_ends, b_ends)
        group_end = np.unique(a_group)
        a_group, b_group = np.searchsorted(group_end, a_group), np.searchsorted(group_end, b_group)
        group_chunk = np.searchsorted(chunk_ends, group_end)
        self._link(a, b, a_group, b_group, group_chunk)
        self._write_groups(a, b, a_group, b_group, group_chunk)
        per_group = np.bincount(a_group, minlength=len(group_end)) * np.bincount(
            b_group, minlength=len(group_end))
        n_links = np.zeros(self.count, np.int64)
        np.add.at(n_links, group_chunk, per_group)
        self.numbers = np.stack([
            np.bincount(group_chunk[a_group], minlength=self.count),
            np.bincount(group_chunk[b_group], minlength=self.count),
            np.bincount(group_chunk, minlength=self.count), n_links, sizes > 0], axis=1).astype(np.uint32)

    def _encode(self, chunks: list[str], first: int) -> Iterator[tuple]:
        """Encode many chunks as one text; where that fails, halves of them."""
        for start in range(0, len(chunks), 2000):
            some = chunks[start:start + 2000]
            ids = self._tokenizers.encode("".join(some))
            sizes = np.array([len(chunk.encode()) for chunk in some])
            if ids is not None and all(
                    np.isin(np.cumsum(sizes), np.cumsum(of[i])).all()
                    for of, i in zip((self._tokenizers.a_sizes, self._tokenizers.b_sizes), ids)):
                yield first + start, sizes, ids
            elif len(some) > 1:
                half = len(some) // 2
                yield from self._encode(some[:half], first + start)
                yield from self._encode(some[half:], first + start + half)

    def _link(self, a, b, a_group, b_group, group_chunk) -> None:
        """Pair the distinct ids on both sides of every group."""
        groups = np.arange(len(group_chunk) + 1)
        a_key, a_times = np.unique(a_group << 32 | a, return_counts=True)
        b_key, b_times = np.unique(b_group << 32 | b, return_counts=True)
        b_start = np.searchsorted(b_key >> 32, groups)
        of = a_key >> 32
        partners = np.diff(b_start)[of]
        left = np.repeat(np.arange(len(a_key)), partners)
        right = _ranges(b_start[of], partners)
        pairs, self.pairs = np.unique(
            (a_key[left] & 0xFFFFFFFF) << 32 | b_key[right] & 0xFFFFFFFF, return_inverse=True)
        self.a, self.b = pairs >> 32, pairs & 0xFFFFFFFF
        self.times = (a_times[left] * b_times[right]).astype(np.uint32)
        self.links = np.searchsorted(group_chunk[of[left]], np.arange(self.count + 1))

    def _write_groups(self, a, b, a_group, b_group, group_chunk) -> None:
        ids = np.concatenate([a, b])
        place = np.concatenate([2 * a_group, 2 * b_group + 1])
        order = np.argsort(place, kind="stable")
        ids, place = ids[order], place[order]
        closes = np.append(place[1:] != place[:-1], True)[:len(place)]
        mark = np.where(closes, 1 + place % 2, 0)
        words = _id_words(max(len(self._tokenizers.a_bytes), len(self._tokenizers.b_bytes)))
        parts = [words[m][i] for m, i in zip(mark.tolist(), ids.tolist())]
        self.groups = "".join(parts)
        ends = np.cumsum([len(part) for part in parts])
        last = np.searchsorted(group_chunk[place // 2], np.arange(self.count), side="right")
        self.group_sizes = np.diff(np.append(0, ends)[last], prepend=0).astype(np.uint32)


@functools.cache
def _id_words(n: int) -> list[list[str]]:
    return [[f"{i}{mark}" for i in range(n)] for mark in ",|;"]


def _pack(values: np.ndarray) -> bytes:
    """Compress 32-bit numbers, all first bytes first, then all second ones, and so on."""
    return zstandard.compress(values.astype(np.uint32).view(np.uint8).reshape(-1, 4).T.tobytes())


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view(np.uint32).ravel().astype(np.int64)


class BlockChunks:
    """The aligned chunks of a block, worked through in parts to save memory."""

    def __init__(self, chunks: list[str], tokenizers: TokenizerPair):
        parts = [AlignedChunks(chunks[start:start + PART_CHUNKS], tokenizers)
                 for start in range(0, max(1, len(chunks)), PART_CHUNKS)]
        self.count = len(chunks)
        self.numbers = np.concatenate([part.numbers for part in parts])
        self.links = _starts(np.concatenate([np.diff(part.links) for part in parts]))
        self.times = np.concatenate([part.times for part in parts])
        self.group_sizes = np.concatenate([part.group_sizes for part in parts])
        self.groups = "".join(part.groups for part in parts)
        pairs, place = np.unique(np.concatenate([part.a << 32 | part.b for part in parts]), return_inverse=True)
        self.a, self.b = (pairs >> 32).astype(np.int32), (pairs & 0xFFFFFFFF).astype(np.int32)
        first = _starts([len(part.a) for part in parts])
        self.pairs = np.concatenate([place[part.pairs + start].astype(np.uint32)
                                     for part, start in zip(parts, first)])


def _block(block: int, doc_ids: list, texts: list[str | None], tokenizers: TokenizerPair) -> dict:
    """Align the texts of one block, in which every distinct chunk is encoded once."""
    known: dict[str, int] = defaultdict(count().__next__)
    codes = [np.fromiter(map(known.__getitem__, CHUNK.findall(" " + text)), np.uint32) if text
             else np.zeros(0, np.uint32) for text in texts]
    chunks = BlockChunks(list(known), tokenizers)
    docs = np.zeros(len(chunks.a), np.int32)
    pair_seen = np.zeros(len(chunks.a), np.int64)
    code_seen = np.zeros(chunks.count, np.int64)
    sizes = np.diff(chunks.links)
    for own in codes:
        if not chunks.numbers[own, 4].all():
            continue
        own = _distinct(own, code_seen)
        docs[_distinct(chunks.pairs[_ranges(chunks.links[own], sizes[own])], pair_seen)] += 1
    return {
        "block": block, "doc_ids": doc_ids,
        "doc_chunks": _pack(np.array([len(c) for c in codes])),
        "codes": _pack(np.concatenate(codes)),
        "chunk_numbers": _pack(chunks.numbers.T.ravel()),
        "chunk_links": _pack(sizes),
        "link_pairs": _pack(chunks.pairs),
        "link_times": _pack(chunks.times),
        "chunk_groups": _pack(chunks.group_sizes),
        "groups": zstandard.compress(chunks.groups.encode()),
        "a": chunks.a, "b": chunks.b, "docs": docs}


def _distinct(values: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Each value once; ``seen`` is scratch space with a place per possible value."""
    order = np.arange(len(values))
    seen[values] = order
    return values[seen[values] == order]


def _finish(block: pa.Table, counts: pa.Table) -> pa.Table:
    """Numbers and groups of a block's documents from the corpus-wide pair counts."""
    row = {name: block.column(name)[0].as_py() for name in block.column_names if name != "doc_ids"}

    def read(name: str) -> np.ndarray:
        return _unpack(row[name])

    at = counts.column("pair").to_numpy()
    total, best = np.zeros((2, len(at)), np.int64)
    total[at] = counts.column("total").to_numpy()
    best[at] = counts.column("best").to_numpy()
    pairs, times, codes = read("link_pairs"), read("link_times"), read("codes")
    link_at = _starts(read("chunk_links"))
    numbers = read("chunk_numbers").reshape(5, -1)
    valid = numbers[4]
    per_chunk = np.concatenate([numbers[:4], [
        np.diff(_starts(times * of[pairs])[link_at]) for of in (best, total)]])
    doc_at = _starts(read("doc_chunks"))
    usable = np.diff(_starts(1 - valid[codes])[doc_at]) == 0
    columns = [np.diff(_starts(of[codes])[doc_at]) * usable for of in per_chunk]
    text, text_at = zstandard.decompress(row["groups"]).decode(), _starts(read("chunk_groups")).tolist()
    texts = [text[i:j] for i, j in zip(text_at, text_at[1:])]
    groups = ["".join(map(texts.__getitem__, codes[i:j].tolist()))[:-1] if ok else ""
              for i, j, ok in zip(doc_at, doc_at[1:], usable)]
    return pa.table([block.column("doc_ids").combine_chunks().flatten(), *columns,
                     pa.array(groups, pa.string())],
                    names=[part.split()[0] for part in RESULT_SCHEMA.split(", ")])


def align_tokenizers(docs: DataFrame, a_path: str, b_path: str,
                     block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Align the tokens of two tokenizers in every text and count linked ids corpus-wide.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  ``a_path`` is a
    byte-level BPE file of the tokenizers library, ``b_path`` a sentencepiece file; both
    must be readable on every executor.  One space is put before each text.  Byte offsets
    at which tokens of both end cut a text into groups; every token of A in a group is
    linked with every token of B there.  A pair of ids counts as many documents as hold it
    linked.

    Returns one row per input row: ``doc_id``; ``n_a``, ``n_b``, ``n_groups`` and
    ``n_links``; ``n_best``, the links whose count is the highest of their A id, ties
    included; ``count_sum``, the counts summed over links; and ``groups``, the ids as
    ``a1,a2|b1;a3|b2,b3``.  Null and empty texts, and texts that a tokenizer does not
    give back byte for byte, have zeros and no groups.  Repeated rows count once each.
    An empty table gives no rows.

    A block of texts is one row, and each of its distinct pairs is shuffled once, so a
    frequent pair has one row per block.  A text is never cut: a very long one is a block
    of its own.
    """
    ship_package(docs.sparkSession)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = _tokenizer_pair(a_path, b_path)
        number = count(TaskContext.get().partitionId() << 33)
        schema = pa.schema([
            (name, {"long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64()),
                    "array<int>": pa.list_(pa.int32())}[kind])
            for name, kind in (part.split() for part in BLOCK_SCHEMA.split(", "))])
        for batch in batches:
            ids, texts = (column.to_pylist() for column in batch.columns)
            start = size = 0
            for end, text in enumerate(texts, 1):
                size += len(text or "")
                if size >= block_chars or end == len(texts):
                    yield pa.RecordBatch.from_pylist(
                        [_block(next(number), ids[start:end], texts[start:end], tokenizers)], schema)
                    start, size = end, 0

    blocks = written(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
                     .mapInArrow(align, BLOCK_SCHEMA), "aligned_blocks")
    pairs = blocks.select("block", F.posexplode(F.arrays_zip("a", "b", "docs")).alias("pair", "of")).select(
        "block", "pair", "of.*")
    totals = pairs.groupBy("a", "b").agg(F.sum("docs").alias("total"))
    # An A id has at most as many partners as B has ids.
    best = F.max("total").over(Window.partitionBy("a")) == F.col("total")
    counts = pairs.drop("docs").join(totals.select("*", best.alias("best")), ["a", "b"]).select(
        F.col("block").alias("of"), "pair", "total", F.col("best").cast("long"))
    return blocks.drop("a", "b", "docs").groupBy("block").cogroup(
        counts.groupBy("of")).applyInArrow(_finish, RESULT_SCHEMA)

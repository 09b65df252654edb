"""Scoring texts by context-tree weighting over bytes.

A text is coded byte by byte: its words with single spaces between, then a line break
as its end.  Each byte is eight binary decisions.  A decision's contexts are the last
0, 1, ... ``DEPTH`` bytes, at most back to the start of the text.  Every context
estimates the decision by Krichevsky-Trofimov counts, and the weighting mixes the
estimates of all depths by how well each has served in training.

Documents are cut into blocks.  A block lists each of its words and grams (a byte with
its context) once, packed into one row per bucket of keys.  A bucket adds up the counts
of all blocks, and then answers each block's list in the list's own order, so no table
of words or contexts has to fit into one machine, and texts move only once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from quartet.llm.common import small_arrow_batches, whole_text, written
from quartet.session import ship_package

#: A gram, seven bytes of context and the coded byte, fills a 64-bit key.
DEPTH = 7
#: Grams that share this many context bytes are counted and scored together.
SHARED = 3
#: Trees are built over about this many grams at a time.
TREE_GRAMS = 1 << 17
#: Sorted lists are merged in ranges of about this many keys of the longest, to save memory.
MERGED_KEYS = 1 << 18
END = b"\n"
#: A block is closed at this many bytes of text; one document is never divided.
BLOCK_BYTES = 32 << 20
#: Texts are coded in parts of about this many bytes, to keep the arrays small.
PART_BYTES = 2 << 20
HALF = np.log(0.5)
BITS = np.arange(8, dtype=np.uint64)[:, None]


def _mask(depth: int) -> np.uint64:
    """Selects a node's last ``depth`` context bytes and its place in the byte."""
    return np.uint64((((1 << 8 * depth) - 1) << (64 - 8 * depth)) | 0xFF)


def parts(texts: list[bytes]) -> Iterator[slice]:
    """Consecutive runs of texts of about ``PART_BYTES`` each."""
    start = size = 0
    for at, text in enumerate(texts):
        size += len(text)
        if size >= PART_BYTES or at == len(texts) - 1:
            yield slice(start, at + 1)
            start, size = at + 1, 0


def grams(texts: list[bytes]) -> np.ndarray:
    """Every byte of the texts with its context, in order.

    The highest byte of a gram is the byte before, the next the one before that, and
    so on; the lowest is the coded byte.  Texts end in ``END``; contexts reach back to
    the end before the text.
    """
    coded = b"".join([b"\0" * (DEPTH - 1), END, *texts])
    windows = np.ndarray(len(coded) - DEPTH, "<u8", coded, strides=(1,))
    gram = (windows << np.uint64(8)) | (windows >> np.uint64(56))
    starts = np.cumsum([0, *map(len, texts)])
    for at in range(DEPTH - 1):
        gram[starts[starts + at < len(gram)] + at] &= _mask(at + 1)
    return gram


def pack(values: np.ndarray) -> bytes:
    """The array, compressed with the first bytes of all values together, then the second."""
    return zstandard.compress(values.view(np.uint8).reshape(len(values), -1).T.tobytes(), 1)


def unpack(packed: bytes, dtype: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(dtype).itemsize, -1).T).view(dtype).ravel()


def gram_counts(texts: list[bytes], counted: list[bool]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct grams of the texts and how often the counted texts hold each."""
    tally = Tally()
    for part in parts(texts):
        for use in (True, False):
            some = [text for text, is_counted in zip(texts[part], counted[part])
                    if is_counted == use]
            if some:
                keys, n = np.unique(grams(some), return_counts=True)
                tally.add(keys, n * use)
    return tally.sums()


def word_counts(texts: list[bytes], counted: list[bool]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of the texts' distinct words and how often the counted texts hold each."""
    n: Counter[bytes] = Counter()
    for text, use in zip(texts, counted):
        if use:
            n.update(_tokens(text))
        else:
            n.update(dict.fromkeys(_tokens(text), 0))
    return _add_equal(_hashes(n), np.fromiter(n.values(), dtype=np.int64, count=len(n)))


def _tokens(text: bytes) -> list[bytes]:
    """The words of a coded text and its end."""
    return [*text.split(), END]


def _hashes(words: Counter[bytes] | dict[bytes, int]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))


def _add_equal(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, with the sum of each one's numbers."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    return keys[first], np.add.reduceat(n[order], first)


class Tally:
    """Adds up counts by key, from lists in key order, holding little more than the distinct keys."""

    def __init__(self) -> None:
        self._parts: list[tuple[np.ndarray, np.ndarray]] = []
        self._waiting = self._distinct = 0

    def add(self, keys: np.ndarray, n: np.ndarray) -> None:
        self._parts.append((keys, n))
        self._waiting += len(keys)
        if self._waiting > 1_000_000 + self._distinct:
            self.sums()

    def sums(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct keys in order, and their counts."""
        bounds = max((keys for keys, _ in self._parts), key=len)[MERGED_KEYS::MERGED_KEYS]
        cuts = [[0, *np.searchsorted(keys, bounds), len(keys)] for keys, _ in self._parts]
        merged = []
        for at in range(len(bounds) + 1):
            runs = [slice(*cut[at:at + 2]) for cut in cuts]
            merged.append(_add_equal(*(np.concatenate([part[which][run] for part, run in zip(
                self._parts, runs)]) for which in (0, 1))))
        keys, n = map(np.concatenate, zip(*merged))
        self._parts, self._waiting, self._distinct = [(keys, n)], 0, len(keys)
        return keys, n


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, eight steps up where it is exact to 1e-13."""
    shift = np.ones_like(x)
    for k in range(8):
        shift *= x + k if k else x
        if k == 3:
            low, shift = shift, np.ones_like(x)
    y = x + 8
    series = 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + series - np.log(low) - np.log(shift)


#: Logarithms of the gamma function at k + 1/2 and k + 1, for the many small counts.
SMALL = 1 << 12
GAMMAS = {more: _log_gamma(np.arange(SMALL) + more) for more in (0.5, 1.0)}


def _count_log_gamma(n: np.ndarray, more: float) -> np.ndarray:
    """``_log_gamma(n + more)`` for whole numbers ``n``."""
    logs = GAMMAS[more][np.minimum(n, SMALL - 1).astype(np.int64)]
    large = np.flatnonzero(n >= SMALL)
    logs[large] = _log_gamma(n[large] + more)
    return logs


def _estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives to all decisions."""
    return (_count_log_gamma(zeros, 0.5) + _count_log_gamma(ones, 0.5)
            - _count_log_gamma(zeros + ones, 1.0) - np.log(np.pi))


class Level:
    """The nodes of one depth: context and place in the byte, with their decisions."""

    def __init__(self, nodes: np.ndarray, zeros: np.ndarray, ones: np.ndarray,
                 deeper: np.ndarray | None):
        self.nodes, self.zeros, self.ones = nodes, zeros, ones
        estimate = _estimate(zeros, ones)
        self.weighted = estimate if deeper is None else HALF + np.logaddexp(estimate, deeper)
        self.stop = np.exp(estimate - self.weighted + (0.0 if deeper is None else HALF))
        self.next_one = (ones + 0.5) / (zeros + ones + 1.0)

    def above(self, depth: int) -> tuple[Level, np.ndarray]:
        """The level of the next shorter contexts, and each node's place there."""
        nodes, at = np.unique(self.nodes & _mask(depth), return_inverse=True)
        zeros, ones, deeper = (np.bincount(at, weights=w, minlength=len(nodes))
                               for w in (self.zeros, self.ones, self.weighted))
        return Level(nodes, zeros, ones, deeper), at

    def mix(self, state: np.ndarray) -> np.ndarray:
        """Add this depth to (mixed so far, share left, deepest estimate) of each node.

        Contexts that training never saw leave the state as it is.
        """
        mixed, left, last = state
        seen = self.zeros + self.ones > 0
        stop = np.where(seen, self.stop, 0.0)
        return np.array([mixed + left * stop * self.next_one, left * (1 - stop),
                         np.where(seen, self.next_one, last)])


def _levels(gram: np.ndarray, n: np.ndarray) -> tuple[list[Level], list[np.ndarray], np.ndarray]:
    """The tree from depth ``DEPTH`` up to ``SHARED``, the places between, and the decisions.

    Grams are distinct and in order.
    """
    byte = gram & np.uint64(0xFF)
    prefix = (np.uint64(1) << BITS) | (byte >> (np.uint64(8) - BITS))
    bit = ((byte >> (np.uint64(7) - BITS)) & np.uint64(1)).astype(bool)
    node = ((gram & ~np.uint64(0xFF)) | prefix).ravel()  # equal ones are neighbours
    first = np.diff(node, prepend=~node[:1]) != 0
    nodes, at = node[first], np.cumsum(first) - 1
    each = np.tile(n.astype(float), 8)
    ones = np.bincount(at, weights=each * bit.ravel(), minlength=len(nodes))
    zeros = np.bincount(at, weights=each, minlength=len(nodes)) - ones
    levels, places = [Level(nodes, zeros, ones, None)], [at]
    for depth in range(DEPTH - 1, SHARED - 1, -1):
        level, at = levels[-1].above(depth)
        levels.append(level)
        places.append(at)
    return levels, places, bit


#: The type in which the values of words and grams are sent back.
VALUES = {"word": np.float64, "gram": np.float32}
LISTS = "kind string, bucket int, block long, keys binary, n binary"
ANSWERS = "kind string, bucket int, of_block long, value binary"
TEXTS = "doc_ids array<long>, counted array<boolean>, texts binary"


def _batch(schema: str, rows: list[tuple]) -> pa.RecordBatch:
    """Rows in the order of a schema of the column types used here."""
    types = {"string": pa.string(), "int": pa.int32(), "long": pa.int64(), "binary": pa.binary(),
             "double": pa.float64(), "boolean": pa.bool_(), "array<long>": pa.list_(pa.int64()),
             "array<boolean>": pa.list_(pa.bool_())}
    names, kinds = zip(*(field.split() for field in schema.split(", ")))
    return pa.RecordBatch.from_arrays(
        [pa.array(column, types[kind]) for column, kind in zip(zip(*rows), kinds)], list(names))


def _deal(kind: str, keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts distinct keys by bucket, and where each bucket begins in it."""
    by = _context(keys) if kind == "gram" else keys
    bucket = ((by * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)) % np.uint64(buckets)
    bucket = bucket.astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket, kind="stable")
    return order, np.searchsorted(bucket[order], np.arange(buckets + 1))


def cut_into_blocks(docs: DataFrame, counted: Column, buckets: int) -> DataFrame:
    """Write the coded texts in blocks, with the words and grams that each block holds.

    A row of kind ``text`` holds the documents of one block.  Rows of kind ``word`` and
    ``gram`` hold the keys of one block and bucket with their occurrences in documents
    where ``counted`` is true.  Grams that share their last ``SHARED`` context bytes
    share their bucket.
    """
    def lists(kind, block, keys, n):
        order, cuts = _deal(kind, keys, buckets)
        for k in np.flatnonzero(np.diff(cuts)):
            some = order[cuts[k]:cuts[k + 1]]
            yield (kind, int(k), block, pack(keys[some]), pack(n[some]), None, None, None)

    def rows(block: int, found: list[tuple]) -> pa.RecordBatch:
        doc_ids, use, texts = map(list, zip(*found))
        packed = zstandard.compress(b"".join(texts), 1)
        return _batch(f"{LISTS}, {TEXTS}", [
            ("text", None, block, None, None, doc_ids, use, packed),
            *lists("word", block, *word_counts(texts, use)),
            *lists("gram", block, *gram_counts(texts, use))])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size, found = TaskContext.get().partitionId() << 24, 0, []
        for batch in batches:
            for doc_id, use, text in zip(*(column.to_pylist() for column in batch.columns)):
                found.append((doc_id, use, b" ".join([*text.encode().lower().split(), END])))
                size += len(text)
                if size >= BLOCK_BYTES:
                    yield rows(block, found)
                    block, size, found = block + 1, 0, []
        if found:
            yield rows(block, found)

    read = docs.select(F.col("doc_id").cast("long"), F.coalesce(counted, F.lit(True)),
                       whole_text(F.col("text")))
    with small_arrow_batches(docs.sparkSession):
        return written(read.mapInArrow(cut, f"{LISTS}, {TEXTS}"), "text_blocks")


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The counts of each bucket over all blocks, with their total and the keys seen."""
    tallies: dict[tuple, Tally] = {}
    for batch in batches:
        for kind, bucket, _, keys, n in zip(*(column.to_pylist() for column in batch.columns)):
            tallies.setdefault((kind, bucket), Tally()).add(
                unpack(keys, np.uint64), unpack(n, np.int64))
    for (kind, bucket), tally in tallies.items():
        keys, n = tally.sums()
        yield _batch(f"{LISTS}, total long, seen long", [
            (kind, bucket, None, pack(keys), pack(n), int(n.sum()), int((n > 0).sum()))])


def _context(keys: np.ndarray) -> np.ndarray:
    """The last ``SHARED`` context bytes of grams."""
    return keys >> np.uint64(64 - 8 * SHARED)


def _trees(keys: np.ndarray) -> Iterator[slice]:
    """Runs of sorted grams that divide no context of ``SHARED`` bytes."""
    context = _context(keys)
    starts = np.unique(np.searchsorted(context, context[::TREE_GRAMS]))
    yield from map(slice, starts, [*starts[1:], len(keys)])


def _tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What contexts of ``SHARED`` bytes and more add to each node one byte shorter."""
    for batch in batches:
        for packed, packed_n in zip(*(column.to_pylist() for column in batch.columns)):
            keys, n = unpack(packed, np.uint64), unpack(packed_n, np.int64)
            for tree in _trees(keys):
                deep = _levels(keys[tree], n[tree])[0][-1]
                nodes, at = np.unique(deep.nodes & _mask(SHARED - 1), return_inverse=True)
                sums = [np.bincount(at, weights=w, minlength=len(nodes))
                        for w in (deep.zeros, deep.ones, deep.weighted)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(nodes.view(np.int64)), *map(pa.array, sums)],
                    ["node", "zeros", "ones", "deeper"])


def shortest_contexts(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of depth ``SHARED - 1`` and their mixing state after all depths up to it.

    These depths join all buckets, so their nodes pass through Spark's driver: at most
    255 for each pair of bytes that text can hold, however many documents there are.
    """
    rows = counts.select("keys", "n").mapInArrow(
        _tops, "node long, zeros double, ones double, deeper double").groupBy("node").agg(
        F.sum("zeros"), F.sum("ones"), F.sum("deeper")).toArrow()
    nodes, zeros, ones, deeper = (column.to_numpy() for column in rows.columns)
    nodes = nodes.view(np.uint64)
    order = np.argsort(nodes)
    levels, places = [Level(nodes[order], zeros[order], ones[order], deeper[order])], []
    for depth in range(SHARED - 2, -1, -1):
        level, at = levels[-1].above(depth)
        levels.append(level)
        places.append(at)
    root = len(levels[-1].nodes)
    state = levels[-1].mix(np.array([np.zeros(root), np.ones(root), np.full(root, 0.5)]))
    for level, at in zip(levels[-2::-1], places[::-1]):
        state = level.mix(state[:, at])
    return levels[0].nodes, state


def gram_logs(keys: np.ndarray, n: np.ndarray, top: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The log10 probability of each gram's byte after its context."""
    return np.concatenate([_tree_logs(keys[tree], n[tree], top) for tree in _trees(keys)])


def _tree_logs(keys: np.ndarray, n: np.ndarray, top: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    levels, places, bit = _levels(keys, n)
    known, states = top
    state = states[:, np.searchsorted(known, levels[-1].nodes & _mask(SHARED - 1))]
    for level, place in zip(levels[::-1], [*places[:0:-1], None]):
        state = level.mix(state)
        if place is not None:
            state = state[:, place]
    one_next = (state[0] + state[1] * state[2])[places[0]].reshape(8, -1)
    return np.log10(np.where(bit, one_next, 1 - one_next)).sum(axis=0)


def text_logs(texts: list[bytes], values: Callable[[np.ndarray], np.ndarray]) -> list[float]:
    """The sum over each text's grams of their values, which are asked for once per block.

    ``values`` gets the distinct grams in order.
    """
    keys, _ = gram_counts(texts, [True] * len(texts))
    logs, scores = values(keys), []
    for part in parts(texts):
        some, at = np.unique(grams(texts[part]), return_inverse=True)
        each = logs[np.searchsorted(keys, some)][at]
        ends = np.cumsum([0, *map(len, texts[part])])
        scores.extend(np.add.reduceat(each, ends[:-1], dtype=float).tolist())
    return scores


def _answer(blocks: DataFrame, sums: DataFrame, buckets: int) -> DataFrame:
    """The values of each block's keys: log10(count + 1) of words, log10 probability of grams.

    Those of grams are sent in single precision.
    """
    top = blocks.sparkSession.sparkContext.broadcast(shortest_contexts(sums.where("kind = 'gram'")))
    lists = sums.select("kind", "bucket", F.lit(-1).cast("long").alias("block"), "keys", "n").unionByName(
        blocks.where("kind != 'text'").select("kind", "bucket", "block", "keys",
                                              F.lit(None).cast("binary").alias("n")))

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = values = None
        for batch in batches:
            for kind, bucket, block, keys, n in zip(*(column.to_pylist() for column in batch.columns)):
                asked = unpack(keys, np.uint64)
                if block == -1:
                    known, counts = asked, unpack(n, np.int64)
                    values = (gram_logs(known, counts, top.value).astype(VALUES["gram"])
                              if kind == "gram" else np.log10(counts + 1.0))
                else:
                    found = values[np.searchsorted(known, asked)]
                    yield _batch(ANSWERS, [(kind, bucket, block, pack(found))])

    return (lists.repartitionById(buckets, F.col("bucket"))
            .sortWithinPartitions("kind", "bucket", "block")
            .mapInArrow(answer, ANSWERS))


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score whole texts by a context-tree model of the documents not held out.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Texts are read
    as lower-cased (A-Z) words and one end; null and empty texts are the end alone.
    Returns one row per input row: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` (log10 probability by
    single tokens with one added to every count), ``score`` (log10 probability by the
    context tree) and ``bits_per_byte``.  Without training documents every decision is
    even.  An empty table gives no rows.

    Words are told apart by 64-bit hashes.  Keys are dealt into as many buckets as the
    session has shuffle partitions.
    """
    spark = docs.sparkSession
    ship_package(spark)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = cut_into_blocks(docs, ~held_out, buckets)
    sums = written(blocks.where("kind != 'text'").select("kind", "bucket", "block", "keys", "n")
                   .repartitionById(buckets, F.col("bucket"))
                   .mapInArrow(_add_up, f"{LISTS}, total long, seen long"), "key_counts")
    total, distinct = sums.where("kind = 'word'").agg(
        F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum("seen"), F.lit(0))).first()
    every = np.log10(total + distinct + 1)

    def score(block: pa.Table, found: pa.Table) -> pa.Table:
        def values(kind: str, keys: np.ndarray) -> np.ndarray:
            """The values sent back for the block's distinct keys, which lie in bucket order."""
            sent = sorted((bucket, value) for of, bucket, value in zip(
                *(found[name].to_pylist() for name in ("kind", "bucket", "value"))) if of == kind)
            value = np.empty(len(keys), VALUES[kind])
            value[_deal(kind, keys, buckets)[0]] = np.concatenate(
                [unpack(packed, VALUES[kind]) for _, packed in sent])
            return value

        def word_scores(texts: list[bytes]) -> list[tuple]:
            """Tokens, known tokens and base score of each text."""
            words = dict.fromkeys(word for text in texts for word in _tokens(text))
            keys, at = np.unique(_hashes(words), return_inverse=True)
            words = dict(zip(words, values("word", keys)[at].tolist()))
            scores = []
            for text in texts:
                logs = np.array([words[word] for word in _tokens(text)])
                scores.append((len(logs), int((logs > 0).sum()), logs.sum() - len(logs) * every))
            return scores

        texts = zstandard.decompress(block["texts"][0].as_py()).splitlines(keepends=True)
        n_tokens, n_known, base = zip(*word_scores(texts))
        tree = text_logs(texts, lambda keys: values("gram", keys))
        bits = [-log / np.log10(2) / len(text) for log, text in zip(tree, texts)]
        return pa.table({
            "doc_id": pa.array(block["doc_ids"][0].as_py(), pa.int64()),
            "held_out": pa.array([not use for use in block["counted"][0].as_py()], pa.bool_()),
            "n_tokens": pa.array(n_tokens, pa.int64()), "n_known": pa.array(n_known, pa.int64()),
            "train_tokens": pa.array([total] * len(texts), pa.int64()),
            "base_score": pa.array(base, pa.float64()), "score": pa.array(tree, pa.float64()),
            "bits_per_byte": pa.array(bits, pa.float64())})

    texts = blocks.where("kind = 'text'").select("block", "doc_ids", "counted", "texts")
    return (texts.groupBy("block").cogroup(_answer(blocks, sums, buckets).groupBy("of_block"))
            .applyInArrow(score, (
                "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                "base_score double, score double, bits_per_byte double")))

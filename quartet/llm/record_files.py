"""Token ids in length-delimited binary record files with a separate offset index.

A record is framed as in TFRecord files: the payload's length (unsigned 64-bit), the masked
CRC-32C of those eight bytes, the payload, and the payload's masked CRC-32C, all
little-endian.  The payload holds the document id (signed 64-bit; the smallest number stands
for null), the number of token ids (unsigned 32-bit) and the ids, of 16 bits each where the
vocabulary allows it and else of 32.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quartet.llm.word_tokens import ID_TYPE, shared_tokenizer, text_slices
from quartet.session import ship_package

HEAD = np.dtype([("length", "<u8"), ("length_crc", "<u4"), ("doc_id", "<i8"), ("n", "<u4")])
FRAME_BYTES = 16
PAYLOAD_HEAD_BYTES = 12
NULL_ID = -(1 << 63)
#: A file that has reached this size is closed and a new one begun.
FILE_BYTES = 256 << 20
#: Neighbouring records are read together up to this size.
READ_BYTES = 16 << 20
INDEX_SCHEMA = ("file string, offset long, bytes long, doc_id long, n_tokens long, "
                "tokens_before long")

CASTAGNOLI = 0x82F63B78
LANE_BYTES = 1024


def _mask(crc: np.ndarray) -> np.ndarray:
    return ((crc >> np.uint32(15) | crc << np.uint32(17)) + np.uint32(0xA282EAD8)).astype("<u4")


@functools.cache
def _crc_tables() -> tuple[np.ndarray, np.ndarray]:
    """The state after two bytes, and after a lane of zero bytes for each byte of the state."""
    state = np.arange(1 << 16, dtype=np.uint32)
    for _ in range(16):
        state = state >> np.uint32(1) ^ np.uint32(CASTAGNOLI) * (state & np.uint32(1))
    lane = np.arange(256, dtype=np.uint32) << np.array([[0], [8], [16], [24]], np.uint32)
    for _ in range(LANE_BYTES // 2):
        lane = state[lane & np.uint32(0xFFFF)] ^ lane >> np.uint32(16)
    return state, lane


def crc32c(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32C of many byte ranges of ``data``, each of four bytes or more.

    Ranges are cut into lanes of equal length, which are all worked through at once and
    then joined.  Zero bytes before a range do not change its remainder.
    """
    two_bytes, lane_of_zeros = _crc_tables()
    lanes = -(-(ends - starts) // LANE_BYTES)
    first = np.cumsum(lanes) - lanes
    padded = np.zeros(int(lanes.sum()) * LANE_BYTES, np.uint8)
    begin = (first + lanes) * LANE_BYTES - (ends - starts)
    for to, start, end in zip(begin.tolist(), starts.tolist(), ends.tolist()):
        padded[to:to + end - start] = data[start:end]
    padded[begin[:, None] + np.arange(4)] ^= 0xFF
    state = np.zeros(len(padded) // LANE_BYTES, np.uint32)
    for column in np.ascontiguousarray(padded.view("<u2").reshape(len(state), -1).T):
        state = two_bytes[(state ^ column) & np.uint32(0xFFFF)] ^ state >> np.uint32(16)
    crc = np.zeros(len(starts), np.uint32)
    for k in range(int(lanes.max(initial=0))):
        some = np.flatnonzero(lanes > k)
        old = crc[some]
        crc[some] = state[first[some] + k] ^ functools.reduce(np.bitwise_xor, (
            table[old >> np.uint32(8 * i) & np.uint32(0xFF)] for i, table in enumerate(lane_of_zeros)))
    return ~crc


def _open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", folder))


def frame_records(doc_ids: list[int | None], ids: list[bytes], width: int) -> tuple[bytes, np.ndarray]:
    """The framed records one after the other, and where each begins and the last ends."""
    small = np.frombuffer(b"".join(ids), ID_TYPE).astype(f"<u{width}").tobytes()
    n = np.array([len(i) // ID_TYPE.itemsize for i in ids], np.int64)
    head = np.zeros(len(ids), HEAD)
    head["length"] = PAYLOAD_HEAD_BYTES + width * n
    head["doc_id"] = [NULL_ID if i is None else i for i in doc_ids]
    head["n"] = n
    at = np.concatenate([[0], np.cumsum(FRAME_BYTES + head["length"].astype(np.int64))])
    first = 8 * np.arange(len(ids))
    head["length_crc"] = _mask(crc32c(head["length"].copy().view(np.uint8), first, first + 8))
    cuts = np.concatenate([[0], width * np.cumsum(n)]).tolist()
    data = np.frombuffer(b"".join(
        part for h, i, j in zip(head, cuts, cuts[1:]) for part in (h.tobytes(), small[i:j], b"\0\0\0\0")),
        np.uint8).copy()
    data[at[1:, None] - 4 + np.arange(4)] = _mask(
        crc32c(data, at[:-1] + 12, at[1:] - 4)).view(np.uint8).reshape(-1, 4)
    return data.tobytes(), at


def parse_records(data: bytes, at: np.ndarray) -> tuple[list[int | None], list[bytes]]:
    """Document ids and token ids (unsigned 32-bit) of framed records, after checking them."""
    raw = np.frombuffer(data, np.uint8)
    head = raw[at[:-1, None] + np.arange(HEAD.itemsize)].view(HEAD).ravel()
    first = 8 * np.arange(len(head))
    sums = raw[at[1:, None] - 4 + np.arange(4)].view("<u4").ravel()
    if not (np.array_equal(head["length"].astype(np.int64) + FRAME_BYTES, np.diff(at))
            and np.array_equal(head["length_crc"], _mask(
                crc32c(head["length"].copy().view(np.uint8), first, first + 8)))
            and np.array_equal(sums, _mask(crc32c(raw, at[:-1] + 12, at[1:] - 4)))):
        raise ValueError("a record does not match its length or checksum")
    ids = []
    for start, end, n in zip((at[:-1] + HEAD.itemsize).tolist(), (at[1:] - 4).tolist(), head["n"].tolist()):
        width = (end - start) // n if n else ID_TYPE.itemsize
        ids.append(np.frombuffer(data, f"<u{width}", n, start).astype(ID_TYPE).tobytes())
    return [None if i == NULL_ID else i for i in head["doc_id"].tolist()], ids


def write_token_records(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = 1,
                        file_bytes: int = FILE_BYTES) -> DataFrame:
    """Tokenize whole documents and write their ids to record files in ``folder``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Each text's ids are
    followed by ``end_id``; null and empty texts are that one id.  Documents are written in
    ascending order of ``doc_id``, null first, through the files in order of their names;
    rows that share an id are ordered by a hash of their texts, and repeated rows are
    written once each.  An empty table gives no files.

    The index is written as Parquet beside the files, in ``folder``/index, and returned: the
    ``file`` name, ``offset`` and ``bytes`` of each record, ``doc_id``, ``n_tokens`` and
    ``tokens_before``, the tokens of the file's earlier records.  A task that is repeated
    writes new files, and the index only names those of the attempt that counts.  ``folder``
    must be new and, like ``tokenizer_path``, reachable from every executor.
    """
    spark = docs.sparkSession
    ship_package(spark)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = shared_tokenizer(tokenizer_path)
        width = 2 if max(len(tokenizer), end_id + 1) <= 1 << 16 else 4
        end = np.array([end_id], ID_TYPE).tobytes()
        system, path = _open_folder(folder)
        system.create_dir(path)
        task = TaskContext.get()
        out, name, files, offset, before = None, "", 0, 0, 0
        try:
            for batch in batches:
                doc_ids = batch.column(0).to_pylist()
                texts = [text or "" for text in batch.column(1).to_pylist()]
                for some in text_slices(texts):
                    if out is None or offset >= file_bytes:
                        if out is not None:
                            out.close()
                        name = f"tokens-{task.partitionId():06d}-{files:04d}-{task.taskAttemptId()}.records"
                        out, files, offset, before = system.open_output_stream(f"{path}/{name}"), files + 1, 0, 0
                    ids = [i + end for i in tokenizer.encode(texts[some])]
                    data, at = frame_records(doc_ids[some], ids, width)
                    out.write(data)
                    n = np.array([len(i) // ID_TYPE.itemsize for i in ids], np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(ids)), pa.array(offset + at[:-1]), pa.array(np.diff(at)),
                         pa.array(doc_ids[some], pa.int64()), pa.array(n),
                         pa.array(before + np.cumsum(n) - n)],
                        [column.split()[0] for column in INDEX_SCHEMA.split(", ")])
                    offset, before = offset + len(data), before + int(n.sum())
        finally:
            if out is not None:
                out.close()

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    order = ["doc_id", F.xxhash64("text")]
    rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        write, INDEX_SCHEMA).write.parquet(f"{folder.rstrip('/')}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The offset index of the record files in ``folder``."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder.rstrip('/')}/index")


def read_token_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that the rows of ``index`` point to, in the order of these rows.

    ``index`` may be any selection or order of the written index, such as a random one for
    training.  Adds ``ids`` (little-endian unsigned 32-bit) to its columns and takes ``doc_id``
    from the files.  Lengths and checksums are verified.  Records that lie next to each
    other are read together.
    """
    ship_package(index.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _open_folder(folder)
        file, opened = None, ""
        for batch in batches:
            names = batch.column("file").to_pylist()
            offsets, sizes = (batch.column(c).to_numpy() for c in ("offset", "bytes"))
            start = 0
            while start < len(names):
                end = start + 1
                while (end < len(names) and names[end] == names[start]
                       and offsets[end] == offsets[end - 1] + sizes[end - 1]
                       and offsets[end] + sizes[end] - offsets[start] <= READ_BYTES):
                    end += 1
                if opened != names[start]:
                    if file is not None:
                        file.close()
                    file, opened = system.open_input_file(f"{path}/{names[start]}"), names[start]
                at = np.concatenate([[0], np.cumsum(sizes[start:end])])
                doc_ids, ids = parse_records(file.read_at(int(at[-1]), int(offsets[start])), at)
                some = batch.slice(start, end - start)
                columns = [pa.array(doc_ids, pa.int64()) if name == "doc_id" else some.column(name)
                           for name in some.schema.names]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(ids, pa.binary())],
                                                 [*some.schema.names, "ids"])
                start = end
        if file is not None:
            file.close()

    return index.select(*[part.split()[0] for part in INDEX_SCHEMA.split(", ")]).mapInArrow(
        read, f"{INDEX_SCHEMA}, ids binary")


def with_token_starts(records: DataFrame, index: DataFrame) -> DataFrame:
    """Add ``start``: how many tokens all files hold before each record.

    Only one row per file of the whole ``index`` is put in order.
    """
    files = index.groupBy("file").agg(F.sum("n_tokens").alias("file_tokens"))
    before = F.sum("file_tokens").over(
        Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    starts = files.select("file", F.coalesce(before, F.lit(0)).alias("file_start"))
    return records.join(starts, "file").withColumn(
        "start", F.col("file_start") + F.col("tokens_before")).drop("file_start")

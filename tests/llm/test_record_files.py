"""Record files read back in and out of order, and damaged ones refused.

The texts are made up for the tests.
"""

from __future__ import annotations

import struct

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quartet.llm.jobs import tokenizer_file
from quartet.llm.record_files import (
    crc32c, frame_records, parse_records, read_token_records, with_token_starts, write_token_records)

PATH = tokenizer_file("word_bpe_49k.json")
TEXTS = ["The river runs on.", "", None, "É漢字 it's 12", "the river " * 30_000, "same", "same", " \n"]


def _plain_crc32c(data: bytes) -> int:
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ (0x82F63B78 if crc & 1 else 0)
    return crc ^ 0xFFFFFFFF


def test_checksums():
    rng = np.random.default_rng(1)
    parts = [b"123456789", *(rng.bytes(n) for n in (4, 5, 1023, 1024, 1025, 5000))]
    ends = np.cumsum([len(part) for part in parts])
    found = crc32c(np.frombuffer(b"".join(parts), np.uint8), np.concatenate([[0], ends[:-1]]), ends)
    assert found.tolist() == [_plain_crc32c(part) for part in parts]
    assert found[0] == 0xE3069283


@pytest.mark.parametrize("width", [2, 4])
def test_frames(width):
    ids = [np.arange(n, dtype="<u4").tobytes() for n in (1, 0, 3000)]
    data, at = frame_records([5, None, -7], ids, width)
    assert parse_records(data, at) == ([5, None, -7], ids)
    length, length_crc = struct.unpack("<QI", data[:12])
    crc = _plain_crc32c(data[:8])
    assert length_crc == ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF
    assert length == 12 + width
    broken = bytearray(data)
    broken[at[2] + 40] ^= 1
    with pytest.raises(ValueError):
        parse_records(bytes(broken), at)


@pytest.mark.parametrize("file_bytes", [1, 1 << 28])
def test_files_hold_every_document_in_order(spark, tmp_path, file_bytes):
    rows = [(i % 7 - 2 if i != 3 else None, text, "clash") for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, file string").repartition(3)
    folder = str(tmp_path / "records")
    index = write_token_records(docs, PATH, folder, file_bytes=file_bytes)
    found = with_token_starts(read_token_records(index, folder), index).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(PATH)
    expected = sorted(((i, np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4").tobytes())
                       for i, text, _ in rows), key=lambda row: (row[0] is not None, row[0] or 0))
    assert [r.doc_id for r in found] == [i for i, _ in expected]
    assert sorted(((r.doc_id is not None, r.doc_id or 0, bytes(r.ids)) for r in found)) == sorted(
        (i is not None, i or 0, ids) for i, ids in expected)
    before = 0
    for row in found:
        assert (row.start, row.n_tokens) == (before, len(row.ids) // 4)
        before += row.n_tokens
    shuffled = read_token_records(index.orderBy(F.rand(3)), folder).collect()
    assert sorted(bytes(r.ids) for r in shuffled) == sorted(bytes(r.ids) for r in found)


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    index = write_token_records(docs, PATH, str(tmp_path / "records"))
    assert read_token_records(index, str(tmp_path / "records")).count() == 0

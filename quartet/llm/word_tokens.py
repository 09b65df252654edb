"""Token ids of whole texts, encoding every distinct word once per task."""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

_GAP = r"\t-\r \x85\xa0  -     　"
#: How tokenizers of this kind split a normalised text into pre-tokens.
PRE_TOKENS = rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{_GAP}\p{{L}}\p{{N}}]+"
ID_TYPE = np.dtype("<u4")


class WordTokenizer:
    """Turns texts into little-endian unsigned 32-bit ids.

    The tokenizer file must hold a BPE vocabulary with word ends (``</w>``) that
    drops white space, so that a text's ids are those of its words in a row.  Ids of
    words seen before are kept; when ``max_words`` are kept, the memory starts afresh.
    """

    def __init__(self, path: str, max_words: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        full = Tokenizer.from_file(path)
        self._normalizer = full.normalizer
        # Words reach this tokenizer normalised and split already.
        self._tokenizer = Tokenizer(full.model)
        self._tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = full.get_vocab()
        self._ends = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self._ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._find = regex.compile(PRE_TOKENS).findall
        self._max_words = max_words
        self._words: dict[bytes, bytes] = {}
        self._pre_tokens: dict[str, bytes] = {}

    def __len__(self) -> int:
        return len(self._ends)

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self._words) > self._max_words:
            self._words.clear()
            self._pre_tokens.clear()
        split = pc.ascii_split_whitespace(pc.ascii_lower(pa.array(texts, pa.large_string())))
        coded = split.flatten().dictionary_encode()
        words = _slices(coded.dictionary)
        known = list(map(self._words.get, words))
        if None in known:
            self._learn([word for word, ids in zip(words, known) if ids is None])
            known = list(map(self._words.__getitem__, words))
        sizes = np.fromiter(map(len, known), np.int64, len(known)) // ID_TYPE.itemsize
        starts = np.cumsum(sizes) - sizes
        codes = coded.indices.to_numpy()
        of_word = sizes[codes]
        ends = np.cumsum(of_word)
        places = np.repeat(starts[codes] - ends + of_word, of_word) + np.arange(of_word.sum())
        ids = np.frombuffer(b"".join(known), ID_TYPE)[places].tobytes()
        cuts = (ID_TYPE.itemsize * np.concatenate([[0], ends])[split.offsets.to_numpy()]).tolist()
        return [ids[start:end] for start, end in zip(cuts, cuts[1:])]

    def _learn(self, words: list[bytes]) -> None:
        """Keep the ids of words that have A-Z in lower case already."""
        plain = [word for word in words if word.isalpha()]  # true of a-z only
        self._words.update(self._encode_pre_tokens(plain))
        parts = {word: self._find(word.decode() if word.isascii()
                                  else self._normalizer.normalize_str(word.decode()))
                 for word in words if not word.isalpha()}
        known = self._pre_tokens
        new = list(set().union(*parts.values()).difference(known))
        known.update(zip(new, (ids for _, ids in self._encode_pre_tokens([x.encode() for x in new]))))
        self._words.update((word, b"".join(map(known.__getitem__, part)))
                           for word, part in parts.items())

    def _encode_pre_tokens(self, pre_tokens: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        for start in range(0, len(pre_tokens), 1000):
            some = pre_tokens[start:start + 1000]
            ids = np.array(self._tokenizer.encode_batch_fast(
                [b" ".join(some).decode()], add_special_tokens=False)[0].ids, dtype=ID_TYPE)
            cuts = (ID_TYPE.itemsize * (np.flatnonzero(self._ends[ids]) + 1)).tolist()
            if len(cuts) != len(some):
                raise ValueError("the tokenizer does not end every pre-token with a word end")
            raw = ids.tobytes()
            yield from zip(some, [raw[i:j] for i, j in zip([0, *cuts], cuts)])


def _slices(strings: pa.LargeStringArray) -> list[bytes]:
    """The values of an array without nulls, as bytes."""
    _, offsets, data = strings.buffers()
    at = np.frombuffer(offsets, np.int64)[strings.offset:strings.offset + len(strings) + 1].tolist()
    raw = data.to_pybytes() if data else b""
    return [raw[i:j] for i, j in zip(at, at[1:])]


def text_slices(texts: list[str], chars: int = 8_000_000) -> Iterator[slice]:
    """Cut a list of texts into slices of about this many characters."""
    start = size = 0
    for end, text in enumerate(texts, 1):
        size += len(text)
        if size >= chars or end == len(texts):
            yield slice(start, end)
            start, size = end, 0


@functools.cache
def shared_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per Python worker, whose later tasks find earlier words known."""
    return WordTokenizer(path)

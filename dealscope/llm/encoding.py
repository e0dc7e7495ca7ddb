"""Exact token ids of whole text columns, encoding each distinct chunk of text once.

Natural text repeats its words. A column is therefore cut into chunks at places
where no pre-tokenizer of the supported kinds joins both sides, each distinct
chunk goes through the ``tokenizers`` library once, and the ids of a text are
those of its chunks in order. A worker process keeps the chunks it has seen, up
to a bound, so later batches and tasks reuse them.

Supported are tokenizers that treat a single white-space character between two
words, and the step from an ASCII letter to a punctuation mark, as a boundary:
byte-level BPE with the usual word pattern, and BPE that drops white space.
"""

from __future__ import annotations

import os
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text cut at a time, and chunks kept per worker process (about 50
# bytes each); beyond that the memory is emptied and filled anew.
SLICE_BYTES = 16_000_000
MAX_CHUNKS = 1_000_000
ENCODE_BATCH = 100

_BREAKS = np.zeros(256, bool)
_BREAKS[list(b"\t\n\v\f\r ")] = True
# First bytes of UTF-8 sequences that can be white space (U+0085, U+00A0,
# U+1680, U+2000 to U+3000): next to them nothing is cut.
_BREAKS[[0xC2, 0xE1, 0xE2, 0xE3]] = True
_LETTERS = np.zeros(256, bool)
_LETTERS[list(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")] = True
_MARKS = np.zeros(256, bool)
_MARKS[list(b".,;:!?")] = True


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(UTF-8 bytes, row offsets from 0) of an Arrow string array; null counts as empty."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], kind, len(texts) + 1, texts.offset * kind().itemsize).astype(np.int64)
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES):
    """Row ranges of ``texts`` holding about ``max_bytes`` each, one text at least."""
    _, offsets = text_buffers(texts)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield texts.slice(first, last - first)
        first = last


def chunk_bounds(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Ascending byte positions at which the texts may be cut, their own ends included."""
    cut = np.zeros(len(raw) + 1, bool)
    if len(raw) > 4:
        gap = np.flatnonzero((raw[3:-1] == 32) | (raw[3:-1] == 10)) + 3
        wide = raw[gap - 3]
        gap = gap[~(_BREAKS[raw[gap - 1]] | _BREAKS[raw[gap + 1]] | (raw[gap - 2] == 0xC2) | (wide >= 0xE1) & (wide <= 0xE3))]
        cut[gap] = True
        cut[gap[raw[gap] == 10] + 1] = True
        cut[1:-1] |= _LETTERS[raw[:-1]] & _MARKS[raw[1:]]
    cut[offsets] = True
    return np.flatnonzero(cut)


class ChunkEncoder:
    """Encodes string arrays with one tokenizer file, remembering distinct chunks."""

    def __init__(self, path: str, max_chunks: int = MAX_CHUNKS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.max_chunks = max_chunks
        self._forget()

    def _forget(self) -> None:
        self.known = pa.array([], pa.string())
        self.ids = np.zeros(0, np.uint32)
        self.ends = np.zeros(1, np.int64)  # chunk k has ids[ends[k]:ends[k + 1]]

    def _learn(self, chunks: pa.Array) -> None:
        ids, sizes = array("I"), array("q")
        for at in range(0, len(chunks), ENCODE_BATCH):
            some = chunks.slice(at, ENCODE_BATCH).to_pylist()
            for found in self.tokenizer.encode_batch_fast(some, add_special_tokens=False):
                ids.extend(own := found.ids)
                sizes.append(len(own))
        self.known = pa.concat_arrays([self.known, chunks])
        self.ids = np.concatenate([self.ids, np.frombuffer(ids, np.uint32)])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.frombuffer(sizes, np.int64))])

    def _chunks(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(number of each chunk in order, position of each text's first chunk and the end)."""
        raw, offsets = text_buffers(texts)
        bounds = chunk_bounds(raw, offsets)
        if len(bounds) < 2:
            return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
        column = pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(raw))
        coded = column.dictionary_encode()
        if len(self.known) + len(coded.dictionary) > self.max_chunks:
            self._forget()
        numbers = pc.index_in(coded.dictionary, value_set=self.known)
        if numbers.null_count:
            self._learn(coded.dictionary.filter(pc.is_null(numbers)))
            new = np.cumsum(numbers.is_null().to_numpy(zero_copy_only=False)) + len(self.known) - numbers.null_count - 1
            numbers = np.where(numbers.is_valid().to_numpy(zero_copy_only=False), pc.fill_null(numbers, 0).to_numpy(), new)
        else:
            numbers = numbers.to_numpy()
        return numbers[coded.indices.to_numpy()], np.searchsorted(bounds, offsets)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text."""
        found = [np.zeros(0, np.int64)]
        for part in slices(texts):
            chunks, firsts = self._chunks(part)
            total = np.concatenate([[0], np.cumsum(self.ends[chunks + 1] - self.ends[chunks])])
            found.append(np.diff(total[firsts]))
        return np.concatenate(found)

    def encode(self, texts: pa.Array):
        """For each slice of texts in order: (ids of all its texts, offsets of each text's ids)."""
        for part in slices(texts):
            chunks, firsts = self._chunks(part)
            begins, sizes = self.ends[chunks], self.ends[chunks + 1] - self.ends[chunks]
            total = np.concatenate([[0], np.cumsum(sizes)])
            yield self.ids[np.repeat(begins - total[:-1], sizes) + np.arange(total[-1])], total[firsts]


_ENCODERS: dict[str, ChunkEncoder] = {}


def encoder_for(path: str) -> ChunkEncoder:
    """This worker process's encoder of a tokenizer file."""
    if path not in _ENCODERS:
        _ENCODERS[path] = ChunkEncoder(path)
    return _ENCODERS[path]

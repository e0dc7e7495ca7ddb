"""Benchmark passages in documents, found by Wu-Manber multi-pattern search.

Documents and benchmark items are reduced to lower-case words separated by one
space. Every run of ten item words is a pattern. The search looks at one block
of bytes at a time: a shift table says how far the next possible match lies
behind that block, so most positions are never read. Where the shift is zero,
the patterns whose prefix ends with the block are fetched from a bucket and
compared byte by byte.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.llm.encoding import slices
from dealscope.llm.tables import read_table

WINDOW_WORDS = 10
# Benchmark text searched for in one pass, in bytes; a larger benchmark is
# searched in several passes, so no task holds more patterns than this gives.
PASS_BYTES = 4_000_000
SHIFT_BITS = 20
LANE_BYTES = 2048

# Bytes that are not part of a word become spaces, A-Z become a-z.
_TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """The lower-case words of a text: runs of ASCII letters, digits and non-ASCII characters."""
    return (text or "").encode().translate(_TO_WORDS).split()


def windows(items: list[tuple[int | None, str | None]], size: int = WINDOW_WORDS) -> dict[bytes, list[int]]:
    """Each distinct run of ``size`` words, framed by spaces, with the items that hold it.

    An item with fewer words is one run; an item without words has none.
    """
    found: dict[bytes, set[int]] = defaultdict(set)
    for item, text in items:
        words = words_of(text)
        for first in range(max(1, len(words) - size + 1) if words else 0):
            found[b" %b " % b" ".join(words[first:first + size])].add(item)
    return {pattern: sorted(x for x in owners if x is not None) for pattern, owners in found.items()}


class Searcher:
    """Shift and bucket tables for patterns of similar length."""

    def __init__(self, patterns: list[bytes]):
        self.patterns = patterns
        self.width = min(map(len, patterns))  # bytes of each pattern that the tables cover
        self.block = max(1, min(8, self.width // 2))
        data = np.frombuffer(b"".join(p[:self.width] for p in patterns), np.uint8).reshape(-1, self.width)
        self.shift = np.full(1 << SHIFT_BITS, self.width - self.block + 1, np.int64)
        for end in range(self.block - 1, self.width):
            keys = self._hash([data[:, end - k] for k in range(self.block)])
            np.minimum.at(self.shift, (keys >> np.uint64(64 - SHIFT_BITS)).astype(np.int64), self.width - 1 - end)
        self.order = np.argsort(keys, kind="stable")  # keys: of the last block of each prefix
        self.buckets = keys[self.order]

    @staticmethod
    def _hash(columns) -> np.ndarray:
        value = np.zeros(len(columns[0]), np.uint64)
        for column in columns:
            value = (value + column + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
            value ^= value >> np.uint64(32)
        return value * np.uint64(0x9E3779B97F4A7C15)

    def find(self, text: np.ndarray) -> list[tuple[int, int]]:
        """(start, pattern number) of every occurrence in an array of bytes.

        Many places of the text are searched side by side, each up to where the next began.
        """
        begins = np.arange(self.width - 1, len(text), LANE_BYTES)
        at, end = begins, np.minimum(begins + LANE_BYTES, len(text))
        places, hashes = [], []
        while len(at):
            keys = self._hash([text[at - k] for k in range(self.block)])
            step = self.shift[(keys >> np.uint64(64 - SHIFT_BITS)).astype(np.int64)]
            hit = step == 0
            if hit.any():
                places.append(at[hit])
                hashes.append(keys[hit])
            at = at + np.maximum(step, 1)
            more = at < end
            at, end = at[more], end[more]
        if not places:
            return []
        places, hashes = np.concatenate(places), np.concatenate(hashes)
        low, high = np.searchsorted(self.buckets, hashes, "left"), np.searchsorted(self.buckets, hashes, "right")
        whole, found = text.data, []
        for k in np.flatnonzero(high > low):
            start = int(places[k]) - self.width + 1
            for number in self.order[low[k]:high[k]]:
                pattern = self.patterns[number]
                if whole[start:start + len(pattern)] == pattern:
                    found.append((start, int(number)))
        return found


def searchers(patterns: list[bytes]) -> list[Searcher]:
    """Searchers by length, since the shortest pattern limits every shift."""
    groups: dict[int, list[bytes]] = defaultdict(list)
    for pattern in sorted(patterns):
        groups[len(pattern).bit_length()].append(pattern)
    return [Searcher(group) for group in groups.values()]


def _search_slice(texts: pa.Array, tools: list[Searcher], owners: dict[bytes, list[int]]):
    """(words, [(first word, words, items)]) of each text."""
    parts = [words_of(text) for text in texts.to_pylist()]
    whole = np.frombuffer(b"".join(b" %b " % b" ".join(words) for words in parts), np.uint8)
    sizes = np.fromiter((sum(map(len, words)) + max(len(words), 1) + 1 for words in parts), np.int64, len(parts))
    ends = np.cumsum(sizes)
    hits: dict[int, list] = defaultdict(list)
    spaces = None
    for tool in tools:
        for start, number in tool.find(whole):
            spaces = np.flatnonzero(whole == 32) if spaces is None else spaces
            doc = int(np.searchsorted(ends, start, "right"))
            first = np.searchsorted(spaces, start) - np.searchsorted(spaces, ends[doc] - sizes[doc])
            pattern = tool.patterns[number]
            hits[doc].append((int(first), pattern.count(b" ") - 1, owners[pattern]))
    return [(len(words), hits.get(k, [])) for k, words in enumerate(parts)]


_SPANS = pa.list_(pa.struct([("first", pa.int32()), ("words", pa.int32()), ("items", pa.list_(pa.int64()))]))


def _passes(benchmark: DataFrame, pass_bytes: int):
    """Benchmark items in lists of bounded size, one list at a time."""
    held, size = [], 0
    for item, text in benchmark.select(F.col("item_id").cast("long"), "text").toLocalIterator():
        held.append((item, text))
        size += len(text or "")
        if size > pass_bytes:
            yield held
            held, size = [], 0
    if held:
        yield held


def find_passages(docs: DataFrame, benchmark: DataFrame, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """(doc_id, text, n_words, spans) for every row of ``docs``.

    spans lists each occurrence of a run of ten benchmark words (or of a whole
    shorter item): its first word in the document, its words, and the items that
    hold it. Items without an id are searched for but not listed. Null texts
    have no words; an empty benchmark is found nowhere.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", "text", F.lit(0).cast("long").alias("n_words"),
                       F.lit(None).cast("array<struct<first:int,words:int,items:array<bigint>>>").alias("spans"))
    for items in [*_passes(benchmark, pass_bytes)] or [[]]:
        owners = spark.sparkContext.broadcast(windows(items))

        def search(batches, owners=owners):
            tools = searchers(list(owners.value))
            for batch in batches:
                done = 0
                for texts in slices(batch.column("text")):
                    part = batch.slice(done, len(texts))
                    done += len(texts)
                    found = _search_slice(texts, tools, owners.value)
                    spans = [[*(old or []), *({"first": a, "words": n, "items": i} for a, n, i in new)]
                             for old, (_, new) in zip(part.column("spans").to_pylist(), found)]
                    yield pa.RecordBatch.from_arrays(
                        [part.column("doc_id"), texts, pa.array([n for n, _ in found], pa.int64()), pa.array(spans, _SPANS)],
                        ["doc_id", "text", "n_words", "spans"])

        rows = rows.mapInArrow(search, rows.schema)
    return rows


def _hit_words(spans) -> int:
    total, reached = 0, 0
    for first, words in sorted((s["first"], s["words"]) for s in spans):
        total += max(0, first + words - max(first, reached))
        reached = max(reached, first + words)
    return total


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_hit, n_items, items_sha256, contaminated) for every row of ``docs``.

    n_hit counts the words inside any benchmark passage, n_items the items with
    such a passage; items_sha256 is the digest of their ids, sorted as text and
    joined by commas.
    """
    def digest(batches):
        for batch in batches:
            out = []
            for spans in batch.column("spans").to_pylist():
                items = sorted({str(item) for span in spans for item in span["items"]})
                out.append((_hit_words(spans), len(items), hashlib.sha256(",".join(items).encode()).hexdigest()))
            hit, count, sha = zip(*out) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_words"), pa.array(hit, pa.int64()), pa.array(count, pa.int64()),
                 pa.array(sha, pa.string()), pa.array([h > 0 for h in hit], pa.bool_())],
                ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return find_passages(docs, benchmark).select("doc_id", "n_words", "spans").mapInArrow(
        digest, f"doc_id {kind}, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """The rows of ``docs`` without any benchmark passage, all columns."""
    text = docs.columns.index("text")
    for items in _passes(benchmark, pass_bytes):
        owners = docs.sparkSession.sparkContext.broadcast(windows(items))

        def keep(batches, owners=owners):
            tools = searchers(list(owners.value))
            for batch in batches:
                clean = [not spans for part in slices(batch.column(text)) for _, spans in _search_slice(part, tools, owners.value)]
                yield batch.filter(pa.array(clean, pa.bool_()))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands in the benchmark."""
    return contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))

"""Exact deduplication by Grace hashing.

Texts are first folded where they are read, so that a text with many copies is
shuffled once per input partition. Equal texts then meet in one task, which
folds them again. Folding keeps distinct texts in an open-addressing table that
compares complete contents. A text that finds the table full goes to one of
several spill files chosen by its hash, and each file is folded by itself in the
same way, with another hash, until everything fits. Spill files are private to
one task attempt and vanish with it.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.llm.tables import read_table, written

TABLE_BYTES = 64_000_000
SPILL_FILES = 16

# A distinct text so far: content, largest id (None if no row has one), rows
# with that id, all rows.
Record = tuple[str, int | None, int, int]


class ContentTable:
    """Open addressing with linear probing; a record's slot follows its content's hash."""

    def __init__(self, max_bytes: int):
        self.max_bytes, self.bytes = max_bytes, 0
        self.slots: list[list | None] = [None] * 1024
        self.used = 0

    def _slot(self, digest: int, content: str) -> int:
        at = digest % len(self.slots)
        while (held := self.slots[at]) is not None and (held[0] != digest or held[1] != content):
            at = (at + 1) % len(self.slots)
        return at

    def _grow(self) -> None:
        old, self.slots = self.slots, [None] * (2 * len(self.slots))
        for held in old:
            if held is not None:
                self.slots[self._slot(held[0], held[1])] = held

    def add(self, digest: int, record: Record) -> bool:
        """Merge the record into its text's entry; False if it is a new text and the table is full."""
        content, keep, ties, rows = record
        held = self.slots[at := self._slot(digest, content)]
        if held is None:
            if self.used and self.bytes + len(content) > self.max_bytes:
                return False
            self.slots[at] = [digest, content, keep, ties, rows]
            self.used += 1
            self.bytes += len(content) + 200
            if 2 * self.used > len(self.slots):
                self._grow()
            return True
        if held[2] == keep:
            held[3] += ties
        elif held[2] is None or keep is not None and keep > held[2]:
            held[2:4] = keep, ties
        held[4] += rows
        return True

    def records(self) -> Iterator[Record]:
        return (tuple(held[1:]) for held in self.slots if held is not None)


def fold(records: Iterator[Record], max_bytes: int = TABLE_BYTES, level: int = 0) -> Iterator[Record]:
    """One record per distinct content, however many there are."""
    table, spills = ContentTable(max_bytes), []
    for record in records:
        digest = xxhash.xxh3_64_intdigest(record[0].encode(), level)
        if not table.add(digest, record):
            spills = spills or [tempfile.TemporaryFile() for _ in range(SPILL_FILES)]
            pickle.dump(record, spills[(digest >> 40) % SPILL_FILES], pickle.HIGHEST_PROTOCOL)
    yield from table.records()
    del table
    for spill in spills:
        spill.seek(0)
        yield from fold(_unpickled(spill), max_bytes, level + 1)
        spill.close()


def _unpickled(file) -> Iterator[Record]:
    while True:
        try:
            yield pickle.load(file)
        except EOFError:
            return


def _records(batches) -> Iterator[Record]:
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            yield from zip(*(column.to_pylist() for column in batch.slice(at, 256).columns))


def _batches(records: Iterator[tuple], schema: pa.Schema, max_rows: int = 4096, max_bytes: int = 16_000_000):
    rows, size = [], 0
    for record in records:
        rows.append(record)
        size += len(record[0])
        if len(rows) == max_rows or size > max_bytes:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
            rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


_COUNTS = [("keep_id", pa.int64()), ("ties", pa.int64()), ("group_size", pa.int64())]


def text_groups(docs: DataFrame, max_bytes: int = TABLE_BYTES) -> DataFrame:
    """(text_sha256, keep_id, ties, group_size), a row per distinct text of ``docs``.

    keep_id is the largest doc_id among the rows with that text (null if none
    has an id), ties the number of rows that carry it.
    """
    one = F.lit(1).cast("long")
    rows = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.col("doc_id").cast("long").alias("keep_id"),
                       one.alias("ties"), one.alias("group_size"))

    def combine(batches):
        return _batches(fold(_records(batches), max_bytes), pa.schema([("text", pa.string()), *_COUNTS]))

    def finish(batches):
        found = ((hashlib.sha256(text.encode()).hexdigest(), *rest) for text, *rest in fold(_records(batches), max_bytes))
        return _batches(found, pa.schema([("text_sha256", pa.string()), *_COUNTS]))

    return rows.mapInArrow(combine, rows.schema).repartition("text") \
        .mapInArrow(finish, "text_sha256 string, keep_id long, ties long, group_size long")


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row of ``docs``.

    Null texts count as empty ones. Of equal texts the row with the largest
    doc_id is kept; rows that repeat that id as well are all marked.
    """
    keyed = docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"))
    return keyed.join(text_groups(docs), "text_sha256") \
        .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without copies: one row of each distinct text, all columns.

    Rows that agree in both id and text are copies too, and one of them stays.
    """
    groups = written(text_groups(docs), "exact_dedup")
    key = F.sha2(F.coalesce(docs["text"], F.lit("")), 256)

    def rows_of(some: DataFrame) -> DataFrame:
        return docs.join(some, (key == some["text_sha256"]) & docs["doc_id"].eqNullSafe(some["keep_id"]), "left_semi")

    tied = groups.where("ties > 1")
    kept = rows_of(groups.where("ties = 1"))
    if tied.isEmpty():
        return kept
    return kept.unionByName(rows_of(tied).dropDuplicates(["doc_id", "text"]))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy that stays in its place."""
    return duplicate_groups(read_table(spark, data_dir, "documents"))

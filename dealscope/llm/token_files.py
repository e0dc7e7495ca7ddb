"""Token ids in files compressed by Re-Pair grammars, readable from any position.

The documents are sorted by id, encoded, and written in blocks of about 250,000
tokens. In each block, frequent pairs of neighbouring ids are replaced
by new symbols (nonterminals), again and again, until no pair is frequent. A
block stores the rules, how many ids each one expands to, and what is left of
the sequence, so a reader finds any position by adding up lengths and expands
only what it needs.

A file set is a Parquet folder with a row for each block:

* shard, block, first_token: place in the order of ids; first_token counts from
  the start of the shard
* doc_ids, lengths: the block's documents and their tokens
* terminals: symbols below this number are token ids
* rules: two symbols for each nonterminal, in order; sizes: its expansion length
* symbols: the compressed sequence (all three little-endian unsigned 32-bit)
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.llm.encoding import encoder_for
from dealscope.llm.tables import read_table
from dealscope.session import new_run_dir

END_ID = 0
BLOCK_TOKENS = 250_000
MIN_PAIRS = 32  # a pair that occurs less often is not worth a rule
ROUND_SHARE = 0.25  # a round replaces all pairs at least this frequent next to the most frequent one

FILE_SCHEMA = ("shard int, block int, first_token long, doc_ids array<bigint>, lengths array<bigint>, "
               "terminals long, rules binary, sizes binary, symbols binary")


def compress(ids: np.ndarray, min_pairs: int = MIN_PAIRS) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """(terminals, rules, expansion sizes, symbols) of a sequence of ids."""
    terminals = int(ids.max()) + 1 if len(ids) else 0
    symbols, rules, sizes = ids.astype(np.int64), [], np.ones(terminals, np.int64)
    # A rare pair never becomes frequent, so after the first round only pairs
    # that were frequent, or hold a new symbol, are counted.
    open_ = np.ones(len(symbols), bool)
    while len(places := np.flatnonzero(open_[:-1])):
        pairs = symbols[places] << 32 | symbols[places + 1]
        order = np.argsort(pairs)
        ranked = pairs[order]
        edges = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1], [True]]))
        counts = np.diff(edges)
        often = counts >= min_pairs
        if not often.any():
            break
        chosen = counts >= max(min_pairs, int(counts.max() * ROUND_SHARE))
        # For each place: the new rule's number from 0, -1 for a frequent pair without one yet, -2 for a rare pair.
        rule = np.empty(len(places), np.int32)
        rule[order] = np.repeat(np.where(chosen, np.cumsum(chosen) - 1, often - 2).astype(np.int32), counts)
        open_[places] = rule > -2
        picked = np.flatnonzero(rule >= 0)
        found, rule = places[picked], rule[picked]
        # Of matches that overlap in a row, every other one is replaced.
        starts = np.concatenate([[True], np.diff(found) > 1])
        run = found[np.flatnonzero(starts)][np.cumsum(starts) - 1]
        apart = (found - run) % 2 == 0
        found, rule = found[apart], rule[apart]
        symbols[found] = len(sizes) + rule
        open_[found] = open_[np.maximum(found - 1, 0)] = True
        keep = np.ones(len(symbols), bool)
        keep[found + 1] = False
        symbols, open_ = symbols[keep], open_[keep]
        pairs = ranked[edges[:-1][chosen]]
        left, right = pairs >> 32, pairs & 0xFFFFFFFF
        rules.append(np.stack([left, right], axis=1))
        sizes = np.concatenate([sizes, sizes[left] + sizes[right]])
    return terminals, np.concatenate(rules) if rules else np.zeros((0, 2), np.int64), sizes[terminals:], symbols


def expand(terminals: int, rules: np.ndarray, sizes: np.ndarray, symbols: np.ndarray, start: int = 0, stop: int | None = None) -> np.ndarray:
    """The ids from position ``start`` up to ``stop``, expanding only the symbols that cover them."""
    def length(of):
        return np.where(of < terminals, 1, sizes[np.maximum(of - terminals, 0)]) if len(sizes) else np.ones(len(of), np.int64)

    ends = np.cumsum(length(symbols))
    total = int(ends[-1]) if len(ends) else 0
    stop = total if stop is None else min(stop, total)
    if start >= stop:
        return np.zeros(0, np.uint32)
    first, last = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left")
    skipped = int(ends[first - 1]) if first else 0
    part = symbols[first:last + 1].astype(np.int64)
    while len(open_ := np.flatnonzero(part >= terminals)):
        wide = np.ones(len(part), np.int64)
        wide[open_] = 2
        at = np.cumsum(wide) - wide
        pair = rules[part[open_] - terminals]
        part = np.repeat(part, wide)
        part[at[open_]], part[at[open_] + 1] = pair[:, 0], pair[:, 1]
    return part[start - skipped:stop - skipped].astype(np.uint32)


def write_tokens(docs: DataFrame, tokenizer_path: str, path: str, end_id: int = END_ID, block_tokens: int = BLOCK_TOKENS) -> None:
    """Write the ids of ``docs`` (doc_id, text) to a new file set, an end id after each document.

    Documents are in ascending doc_id order, those without an id first; null
    texts are empty. Rows that share an id stay next to each other.
    """
    def blocks(batches):
        encoder, shard, number, before = encoder_for(tokenizer_path), TaskContext.get().partitionId(), 0, 0
        names, lengths, parts = [], [], []

        def block():
            terminals, rules, sizes, symbols = compress(np.concatenate(parts))
            raw = [x.astype("<u4").tobytes() for x in (rules, sizes, symbols)]
            values = [shard, number, before, names, lengths, terminals, *raw]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), *[pa.binary()] * 3]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)],
                                              [f.split()[0] for f in FILE_SCHEMA.split(", ")])

        for batch in batches:
            done = 0
            for ids, offsets in encoder.encode(batch.column("text")):
                ends = offsets[1:] + np.arange(1, len(offsets))  # with an end id for each document
                ids, offsets = np.insert(ids, offsets[1:], end_id), np.concatenate([[0], ends])
                own = batch.column("doc_id").slice(done, len(ends)).to_pylist()
                done += len(ends)
                first = 0
                while first < len(own):
                    room = block_tokens - sum(lengths)
                    last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + room, "right")) - 1)
                    names += own[first:last]
                    lengths += np.diff(offsets[first:last + 1]).tolist()
                    parts.append(ids[offsets[first]:offsets[last]])
                    first = last
                    if sum(lengths) >= block_tokens or first < len(own):
                        yield block()
                        number, before = number + 1, before + sum(lengths)
                        names, lengths, parts = [], [], []
        if names:
            yield block()

    docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id") \
        .mapInArrow(blocks, FILE_SCHEMA).write.parquet(path)


def decode_block(row: dict) -> np.ndarray:
    """All ids of one row of a file set."""
    rules, sizes, symbols = (np.frombuffer(row[k], "<u4").astype(np.int64) for k in ("rules", "sizes", "symbols"))
    return expand(row["terminals"], rules.reshape(-1, 2), sizes, symbols)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids) of every document in a file set.

    start counts the ids of all documents before it; ids are little-endian
    unsigned 32-bit numbers, the end id included.
    """
    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    # One row per shard, that is per task that wrote the files.
    sizes = files.groupBy("shard").agg(F.max(F.col("first_token") + F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    starts, total = {}, 0
    for shard, n in sorted(map(tuple, sizes.collect())):
        starts[shard] = total
        total += n

    def decode(batches):
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                ids = decode_block(row).astype("<u4")
                ends = np.cumsum(row["lengths"])
                begins = ends - row["lengths"]
                for at in range(0, len(ends), 1000):
                    some = slice(at, at + 1000)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(row["doc_ids"][some], pa.int64()), pa.array(begins[some] + starts[row["shard"]] + row["first_token"]),
                         pa.array([ids[a:b].tobytes() for a, b in zip(begins[some], ends[some])], pa.binary())], ["doc_id", "start", "ids"])

    return files.mapInArrow(decode, "doc_id long, start long, ids binary")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, number and checksum of each document's ids, as read back from freshly written files."""
    path = new_run_dir(spark, "token_files")
    write_tokens(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), path)
    return read_tokens(spark, path).select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                                           F.crc32("ids").alias("ids_crc32"))

"""Packing documents into training sequences of fixed length.

Documents are encoded, closed with an end id, and only those longer than a
sequence are cut. Pieces are dealt into shards, and a grouping genetic algorithm
packs each shard: a child takes whole well-filled sequences from one parent,
keeps those of the other parent that share no piece with them, and places the
displaced pieces by best fit. Several islands evolve each shard side by side and
pass their best packing on to their neighbour between epochs. A shard that has
reached the least possible number of sequences is done.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.llm.encoding import encoder_for
from dealscope.llm.tables import read_table, written

SEQUENCE_TOKENS = 2048
END_ID = 0
SHARD_PIECES = 4000
ISLANDS, EPOCHS, POPULATION, CHILDREN = 2, 2, 4, 6

_PIECE = "row long, piece int, start long, length long, ids binary"


def token_pieces(docs: DataFrame, tokenizer_path: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """(doc_id, row, piece, start, length, ids): each document's ids with the end id, cut every ``size``.

    ids are little-endian unsigned 32-bit numbers; row tells documents apart that
    share an id. A null or empty text is the end id alone.
    """
    def cut(batches):
        encoder = encoder_for(tokenizer_path)
        for batch in batches:
            done = 0
            for ids, offsets in encoder.encode(batch.column("text")):
                count = len(offsets) - 1
                which, piece, start, length, data = [], [], [], [], []
                for k in range(count):
                    own = np.append(ids[offsets[k]:offsets[k + 1]], np.uint32(end_id)).astype("<u4")
                    for at in range(0, len(own), size):
                        part = own[at:at + size]
                        which.append(done + k)
                        piece.append(at // size)
                        start.append(at)
                        length.append(len(part))
                        data.append(part.tobytes())
                done += count
                which = pa.array(which, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(which), batch.column("row").take(which), pa.array(piece, pa.int32()),
                     pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(data, pa.binary())],
                    ["doc_id", "row", "piece", "start", "length", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row")).mapInArrow(cut, f"doc_id {kind}, {_PIECE}")


def best_fit(bins: list[list[int]], loose: list[int], lengths: np.ndarray, size: int) -> list[list[int]]:
    """``bins`` with the ``loose`` pieces added, longest first, each where it leaves the least room."""
    bins = [list(b) for b in bins]
    room = sorted((size - int(lengths[b].sum()), k) for k, b in enumerate(bins))
    for item in sorted(loose, key=lambda i: -lengths[i]):
        need = int(lengths[item])
        at = bisect_left(room, (need, -1))
        if at == len(room):
            bins.append([item])
            insort(room, (size - need, len(bins) - 1))
        else:
            free, k = room.pop(at)
            bins[k].append(item)
            insort(room, (free - need, k))
    return bins


def crossover(giver: list[list[int]], taker: list[list[int]], lengths: np.ndarray, size: int, dice) -> list[list[int]]:
    """A packing with some of the giver's fullest sequences and what fits of the taker's."""
    fill = np.array([lengths[b].sum() for b in giver])
    full = np.argsort(-fill, kind="stable")[:max(1, len(giver) // 2)]
    chosen = [giver[k] for k in full[dice.random(len(full)) < 0.5]] or [giver[full[0]]]
    used = np.zeros(len(lengths), bool)
    used[np.concatenate(chosen)] = True
    kept, loose = [], []
    for b in taker:
        if used[b].any():
            loose += [i for i in b if not used[i]]
        else:
            kept.append(b)
    return best_fit(chosen + kept, loose, lengths, size)


def _fitness(bins: list[list[int]], lengths: np.ndarray, size: int) -> tuple[int, float]:
    """Fewer sequences first, then fuller ones."""
    return len(bins), -float(sum((lengths[b].sum() / size) ** 2 for b in bins))


def evolve(lengths: np.ndarray, size: int, seed: int, elites: list[list[list[int]]]) -> list[list[int]]:
    """The best packing of an island after one epoch, starting from ``elites`` and random ones."""
    dice = np.random.default_rng(seed)
    least = -(-int(lengths.sum()) // size)
    people = elites or [best_fit([], list(range(len(lengths))), lengths, size)]
    if min(map(len, people)) <= least:
        return min(people, key=len)
    while len(people) < POPULATION:
        some = dice.permutation(len(lengths))
        first = best_fit([], some[:len(some) // 4].tolist(), lengths, size)
        people.append(best_fit(first, some[len(some) // 4:].tolist(), lengths, size))
    ranked = sorted(people, key=lambda p: _fitness(p, lengths, size))
    for _ in range(CHILDREN):
        giver, taker = dice.choice(len(ranked), 2, replace=False)
        ranked.append(crossover(ranked[giver], ranked[taker], lengths, size, dice))
        ranked = sorted(ranked, key=lambda p: _fitness(p, lengths, size))[:POPULATION]
        if len(ranked[0]) <= least:
            break
    return ranked[0]


def _bins(genome: bytes) -> list[list[int]]:
    place = np.frombuffer(genome, np.int32)
    order = np.argsort(place, kind="stable")
    return [b.tolist() for b in np.split(order, np.flatnonzero(np.diff(place[order])) + 1)]


def _genome(bins: list[list[int]], count: int) -> bytes:
    place = np.zeros(count, np.int32)
    for k, b in enumerate(bins):
        place[b] = k
    return place.tobytes()


def _ordered(items: pa.Table) -> pa.Table:
    return items.sort_by([("row", "ascending"), ("piece", "ascending")])


def place_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS, shard_pieces: int = SHARD_PIECES) -> DataFrame:
    """(row, piece, sequence_id, offset) for every row of ``pieces`` (row, piece, length, ...).

    Offsets in a sequence follow each other without gaps. A shard holds about
    ``shard_pieces`` pieces however many there are, so tasks stay small; each
    leaves at most one poorly filled sequence behind.
    """
    items = written(pieces.select("row", "piece", "length"), "packing_items")
    shards = max(1, round(items.where(F.col("length") < size).count() / shard_pieces))
    items = items.withColumn("shard", F.pmod(F.xxhash64("row", "piece"), F.lit(shards)))
    islands = items.withColumn("island", F.explode(F.array(*map(F.lit, range(ISLANDS)))))
    elites = items.sparkSession.createDataFrame([], "shard long, island int, genome binary, sequences long")

    def living(epoch: int):
        def live(key, pieces: pa.Table, best: pa.Table) -> pa.Table:
            lengths = _ordered(pieces).column("length").to_numpy()
            lengths = lengths[lengths < size]
            people = [_bins(g) for g in best.column("genome").to_pylist()]
            found = evolve(lengths, size, hash((key[0].as_py(), key[1].as_py(), epoch)) % 2**32, people) if len(lengths) else []
            return pa.table({"shard": [key[0].as_py()], "island": pa.array([key[1].as_py()], pa.int32()),
                             "genome": [_genome(found, len(lengths))], "sequences": [len(found)]})

        return live

    for epoch in range(EPOCHS):
        # Each island starts from its own best packing and its neighbour's.
        moved = elites.withColumn("island", F.explode(F.array("island", ((F.col("island") + 1) % ISLANDS).cast("int"))))
        elites = written(islands.groupBy("shard", "island").cogroup(moved.groupBy("shard", "island"))
                         .applyInArrow(living(epoch), elites.schema), "packing_elites")
    best = elites.groupBy("shard").agg(F.min_by("genome", F.struct("sequences", "island")).alias("genome"))

    def place(key, pieces: pa.Table, chosen: pa.Table) -> pa.Table:
        pieces = _ordered(pieces)
        lengths = pieces.column("length").to_numpy()
        whole = lengths >= size
        number, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        genome = np.frombuffer(chosen.column("genome")[0].as_py(), np.int32)
        number[~whole] = genome
        number[whole] = np.arange(whole.sum()) + (genome.max() + 1 if len(genome) else 0)
        order = np.argsort(number, kind="stable")
        before = np.cumsum(lengths[order]) - lengths[order]
        first = np.searchsorted(number[order], number[order])
        offset[order] = before - before[first]
        return pa.table({"row": pieces.column("row"), "piece": pieces.column("piece"),
                         "sequence_id": pa.array(number + (key[0].as_py() << 32)), "offset": pa.array(offset)})

    return items.groupBy("shard").cogroup(best.groupBy("shard")) \
        .applyInArrow(place, "row long, piece int, sequence_id long, offset long")


def pack(docs: DataFrame, tokenizer_path: str, size: int = SEQUENCE_TOKENS) -> tuple[DataFrame, DataFrame]:
    """(pieces, places): the token pieces of ``docs``, written to the shared folder, and where each goes.

    Both have row and piece as their key; see ``token_pieces`` and ``place_pieces``.
    """
    pieces = written(token_pieces(docs, tokenizer_path, size), "packing_pieces")
    return pieces, place_pieces(pieces, size)


def packed_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """(doc_id, piece, start, length, ids, sequence_id, offset) of every packed piece; ids are little-endian 32-bit integers.

    The pieces of a sequence, in the order of their offsets, are what a model trains on.
    """
    pieces, places = pack(docs, tokenizer_path)
    return pieces.join(places, ["row", "piece"]).select("doc_id", "piece", "start", "length", "ids", "sequence_id", "offset")


def packed_checksums(docs: DataFrame) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, sequence_id, offset) of every packed piece of ``docs``."""
    pieces, places = pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids").join(places, ["row", "piece"]) \
        .select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return packed_checksums(read_table(spark, data_dir, "documents"))

"""Random forests of fully grown trees, over tables of any size.

Each feature is reduced to a few ranges. Rows that fall into the same ranges are
one row with two counts, from which every tree draws its own bootstrap sample.
Large branches are split by histograms that are summed over all tasks. Once a
branch has few enough rows, they go to one task, which grows the rest of it and
returns the branch's vote on each of its rows. So no tree is ever held whole,
however many leaves it has.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.session import new_run_dir

# Ranges a feature is split into, at most 256.
MAX_BINS = 32
# Distinct rows of a branch that one task grows, and of a block that is dealt out to the branches.
ROWS_PER_BRANCH, ROWS_PER_BLOCK = 250_000, 20_000
# Bytes of packed rows that are written, and later read, at a time: each row can take some 100 KB.
BYTES_AT_ONCE = 16 << 20


@dataclass
class Trunk:
    """The first splits of a tree, by node. ``child`` is the left child, the right one follows; 0 for ends."""

    feature: np.ndarray
    cut: np.ndarray
    child: np.ndarray
    vote: np.ndarray  # of ends that are not grown further, else 0
    rows: np.ndarray  # that a branch has left to grow from this end, else 0
    depth: np.ndarray

    def ends(self, codes: np.ndarray) -> np.ndarray:
        """The node where each row of ``codes`` ends."""
        at = np.zeros(len(codes), np.int64)
        moving = np.arange(len(codes))
        while len(moving := moving[self.child[at[moving]] > 0]):
            node = at[moving]
            at[moving] = self.child[node] + (codes[moving, self.feature[node]] > self.cut[node])
        return at


@dataclass
class Forest:
    """``scores`` has the share of votes for label 1 by ``code``, ``importances`` a value for each feature."""

    features: list[str]
    cuts: list[np.ndarray]
    scores: DataFrame
    importances: np.ndarray

    def score(self, rows: DataFrame) -> DataFrame:
        """``rows`` with their ``score``. They must have been among the rows that the forest was fitted with."""
        return coded(rows, self.features, self.cuts).join(self.scores, "code", "left").drop("code")


def cut_points(rows: DataFrame, features: list[str], bins: int = MAX_BINS) -> list[np.ndarray]:
    """For each feature the least values of its second to last range: quantiles, or all values if they are few."""
    found = []
    for name, values in zip(features, rows.approxQuantile(features, [k / bins for k in range(bins)], 0.001)):
        cuts = np.unique(values)
        if len(cuts) < bins:
            every = [r[0] for r in rows.select(name).distinct().limit(bins + 1).collect()]
            cuts = np.unique(every) if len(every) <= bins else cuts
        found.append(cuts[1:])
    return found


def coded(rows: DataFrame, features: list[str], cuts: list[np.ndarray]) -> DataFrame:
    """``rows`` with ``code``, a byte for the range of each feature."""
    def spread(batches):
        for batch in batches:
            codes = np.empty((batch.num_rows, len(features)), np.uint8)
            for k, name in enumerate(features):
                codes[:, k] = np.searchsorted(cuts[k], batch.column(name).to_numpy(zero_copy_only=False), "right")
            code = pa.FixedSizeBinaryArray.from_buffers(pa.binary(len(features)), len(codes), [None, pa.py_buffer(codes)])
            yield pa.RecordBatch.from_arrays([*batch.columns, code.cast(pa.binary())], [*batch.schema.names, "code"])

    return rows.mapInArrow(spread, f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in rows.schema)}, code binary")


def _best(cells: np.ndarray, zeros: np.ndarray, ones: np.ndarray, bins: int, least: int) -> tuple[np.ndarray, ...]:
    """(node, gain, cut) of the best split of each node that has one.

    ``cells`` are node * bins + range in ascending order, with the weights of
    both labels. The gain is the fall of the Gini impurity times the weight.
    """
    node = cells // bins
    new = np.append(True, node[1:] != node[:-1])
    starts, place = np.flatnonzero(new), np.cumsum(new) - 1
    left0, left1 = np.cumsum(zeros), np.cumsum(ones)
    left0 -= (left0[starts] - zeros[starts])[place]
    left1 -= (left1[starts] - ones[starts])[place]
    all0, all1 = np.add.reduceat(zeros, starts), np.add.reduceat(ones, starts)
    right0, right1 = all0[place] - left0, all1[place] - left1
    left, right = left0 + left1, right0 + right1
    fits = (left >= least) & (right >= least)
    purity = np.where(fits, (left0 ** 2 + left1 ** 2) / np.maximum(left, 1) + (right0 ** 2 + right1 ** 2) / np.maximum(right, 1), -1)
    best = np.maximum.reduceat(purity, starts)
    at = np.flatnonzero((purity == best[place]) & fits)
    at = at[np.append(True, place[at][1:] != place[at][:-1])[:len(at)]]
    own = place[at]
    return node[at], best[own] - (all0[own] ** 2 + all1[own] ** 2) / (all0[own] + all1[own]), cells[at] % bins


def _splits(count: int, features: int, dice: np.random.Generator, best) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(feature, cut, gain) by node; feature is -1 where no split is possible.

    As many features as the square root of their number are tried at each node,
    and more only until one can split it. ``best`` gives the best splits by the
    feature it is given for each node, -1 for nodes to leave out.
    """
    feature, cut, gain = np.full(count, -1), np.zeros(count, np.int64), np.full(count, -1.0)
    order = dice.random((count, features)).argsort(1)
    for k in range(features):
        tried = order[:, k] if k < ceil(sqrt(features)) else np.where(feature < 0, order[:, k], -1)
        if (tried < 0).all():
            break
        node, more, at = best(tried)
        better = more > gain[node]
        node = node[better]
        feature[node], cut[node], gain[node] = tried[node], at[better], more[better]
    return feature, cut, np.maximum(gain, 0)


def grow(codes: np.ndarray, zeros: np.ndarray, ones: np.ndarray, levels: int, least: int, bins: int,
         dice: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Grow a branch on weighted rows: its vote on each row, and the gain by feature."""
    votes, gains = np.zeros(len(codes), np.float32), np.zeros(codes.shape[1])
    # Rows that are not in the sample come last and only follow the splits.
    rows = np.argsort(zeros + ones == 0, kind="stable")
    codes, zeros, ones = codes[rows], zeros[rows], ones[rows]
    sampled, node, count = np.count_nonzero(zeros + ones), np.zeros(len(rows), np.int64), 1
    while True:
        own, zeros, ones = node[:sampled], zeros[:sampled], ones[:sampled]
        all0, all1 = np.bincount(own, zeros, count), np.bincount(own, ones, count)
        votes[rows] = (all1 / np.maximum(all0 + all1, 1))[node]
        mixed = (all0 > 0) & (all1 > 0)
        if levels == 0 or not mixed.any():
            return votes, gains

        def keep(some: np.ndarray) -> None:
            nonlocal rows, codes, zeros, ones, sampled, node, count
            kept = some[node]
            zeros, ones = zeros[kept[:sampled]], ones[kept[:sampled]]
            rows, codes, node = rows[kept], codes[kept], (np.cumsum(some) - 1)[node[kept]]
            sampled, count = len(zeros), np.count_nonzero(some)

        def best(tried: np.ndarray) -> tuple[np.ndarray, ...]:
            own, w0, w1, of = node[:sampled], zeros, ones, codes[:sampled]
            if (tried < 0).any():
                some = np.flatnonzero(tried[own] >= 0)
                own, w0, w1, of = own[some], w0[some], w1[some], of[some]
            cells = own * bins + of[np.arange(len(own)), tried[own]]
            if count * bins <= 2 * len(own):
                w0, w1 = np.bincount(cells, w0, count * bins), np.bincount(cells, w1, count * bins)
                cells = np.flatnonzero(w0 + w1)
                return _best(cells, w0[cells], w1[cells], bins, least)
            # Few rows a node: sorted with their places in one number, which is faster than sorting places.
            both = np.sort(cells << 32 | np.arange(len(cells)))
            cells, at = both >> 32, both & 0xFFFFFFFF
            starts = np.flatnonzero(np.append(True, cells[1:] != cells[:-1]))
            return _best(cells[starts], np.add.reduceat(w0[at], starts), np.add.reduceat(w1[at], starts), bins, least)

        keep(mixed)
        feature, cut, gain = _splits(count, codes.shape[1], dice, best)
        gains += np.bincount(np.maximum(feature, 0), gain, len(gains))
        split = feature >= 0
        keep(split)
        if count == 0:
            return votes, gains
        feature, cut = feature[split], cut[split]
        node = 2 * node + (codes[np.arange(len(node)), feature[node]] > cut[node])
        count, levels = 2 * count, levels - 1


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers in as few bytes each as the largest needs."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0)))).tobytes()


def _unpacked(data: bytes, count: int) -> np.ndarray:
    return np.frombuffer(data, f"u{len(data) // count}").astype(np.int64)


def _blocks(counts: DataFrame) -> DataFrame:
    """Blocks of distinct rows (code, zeros, ones), each packed into one row."""
    def pack(batches):
        part, done, held = TaskContext.get().partitionId() << 32, 0, []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= ROWS_PER_BLOCK:
                yield block(part + done, held)
                done, held = done + 1, []
        if sum(map(len, held)):
            yield block(part + done, held)

    def block(number: int, batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(batches)
        return pa.RecordBatch.from_pylist([{"block": number, "size": len(rows), "codes": b"".join(rows["code"].to_pylist()),
                                            "zeros": _packed(rows["zeros"].to_numpy()), "ones": _packed(rows["ones"].to_numpy())}])

    return counts.mapInArrow(pack, "block long, size long, codes binary, zeros binary, ones binary")


def _kept(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once and read back, in groups of rows that are small enough for any task's memory."""
    path = new_run_dir(df.sparkSession, name)
    df.write.option("parquet.block.size", BYTES_AT_ONCE).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _samples(batches, trees, seed: int):
    """(block, tree, codes, zeros, ones) with the weights of each tree's bootstrap sample, the same in every pass."""
    for batch in batches:
        for row in batch.to_pylist():
            codes = np.frombuffer(row["codes"], np.uint8).reshape(row["size"], -1)
            zeros, ones = (_unpacked(row[name], row["size"]) for name in ("zeros", "ones"))
            for tree in trees:
                dice = np.random.default_rng([seed, tree, row["block"]])
                yield row["block"], tree, codes, dice.poisson(zeros), dice.poisson(ones)


def _split_wide(blocks: DataFrame, trunks: list[Trunk], wide: dict[int, np.ndarray], features: int, bins: int, least: int, seed: int) -> list:
    """The split of each node in ``wide`` (nodes by tree), found from histograms over all rows, with what falls to both sides."""
    def count(batches):
        sums = {tree: np.zeros((features, len(nodes) * bins, 3)) for tree, nodes in wide.items()}
        for _, tree, codes, zeros, ones in _samples(batches, wide, seed):
            slot = np.full(len(trunks[tree].child), -1)
            slot[wide[tree]] = np.arange(len(wide[tree]))
            slot = slot[trunks[tree].ends(codes)]
            some = np.flatnonzero(slot >= 0)
            for k in range(features):
                cells = slot[some] * bins + codes[some, k]
                for at, weights in enumerate((zeros[some], ones[some], None)):
                    sums[tree][k, :, at] += np.bincount(cells, weights, sums[tree].shape[1])
        for tree, cells in sums.items():
            yield pa.RecordBatch.from_pylist([{"tree": tree, "cells": cells.tobytes()}])

    def choose(key, table):
        tree = key[0].as_py()
        nodes = wide[tree]
        cells = sum(np.frombuffer(data.as_py()) for data in table["cells"]).reshape(features, len(nodes), bins, 3)

        def best(tried: np.ndarray) -> tuple[np.ndarray, ...]:
            some = np.flatnonzero(tried >= 0)
            found = np.zeros((len(nodes), bins, 3))
            found[some] = cells[tried[some], some]
            zeros, ones, _ = found.reshape(-1, 3).T
            full = np.flatnonzero(zeros + ones)
            return _best(full, zeros[full], ones[full], bins, least)

        split = _splits(len(nodes), features, np.random.default_rng([seed, tree, int(nodes[0])]), best)
        sides = []
        for k, (feature, cut) in enumerate(zip(*split[:2])):
            parts = cells[feature, k, :cut + 1].sum(0), cells[feature, k, cut + 1:].sum(0)
            sides.append([float(x) for part in parts for x in part])
        return pa.table({"tree": pa.array([tree] * len(nodes), pa.int64()), "node": pa.array(nodes, pa.int64()), "feature": pa.array(split[0], pa.int64()),
                         "cut": pa.array(split[1], pa.int64()), "gain": split[2], "sides": pa.array(sides, pa.list_(pa.float64()))})

    return blocks.mapInArrow(count, "tree long, cells binary").groupBy("tree") \
        .applyInArrow(choose, "tree long, node long, feature long, cut long, gain double, sides array<double>").collect()


def _trunks(blocks: DataFrame, rows: int, trees: int, features: int, bins: int, levels: int, least: int, seed: int) -> tuple[list[Trunk], np.ndarray]:
    """The trees down to branches of at most ROWS_PER_BRANCH rows, and the gains of their splits by tree and feature."""
    # A node is [feature, cut, child, vote, rows, depth].
    nodes, gains = [[[0, 0, 0, 0.0, rows, 0]] for _ in range(trees)], np.zeros((trees, features))
    while True:
        trunks = [Trunk(*(np.array(column) for column in zip(*tree))) for tree in nodes]
        wide = {k: at for k, trunk in enumerate(trunks) if len(at := np.flatnonzero(trunk.rows > ROWS_PER_BRANCH))}
        if not wide or levels == 0:
            return trunks, gains
        for tree, node, feature, cut, gain, sides in _split_wide(blocks, trunks, wide, features, bins, least, seed):
            own, depth = nodes[tree][node], nodes[tree][node][5]
            own[4] = 0
            if feature < 0:
                own[3] = (sides[1] + sides[4]) / max(sides[0] + sides[1] + sides[3] + sides[4], 1)
                continue
            own[:3] = feature, cut, len(nodes[tree])
            gains[tree, feature] += gain
            for zeros, ones, size in (sides[:3], sides[3:]):
                ended = zeros == 0 or ones == 0 or depth + 1 == levels
                nodes[tree].append([0, 0, 0, ones / (zeros + ones) if ended else 0.0, 0 if ended else int(size), depth + 1])


def fit_forest(rows: DataFrame, features: list[str], trees: int = 100, levels: int = 30, least: int = 1, bins: int = MAX_BINS, seed: int = 42) -> Forest:
    """Fit ``trees`` trees to ``label`` (0 or 1); rows whose label is null are scored only.

    Trees grow until a branch has one label, cannot be split or has ``levels``
    levels; both sides of a split have ``least`` sampled rows or more.
    """
    spark = rows.sparkSession
    cuts = cut_points(rows.where("label is not null"), features, bins)

    counts = coded(rows.select("label", *features), features, cuts).groupBy("code").agg(
        F.count_if(F.col("label") == 0).alias("zeros"), F.count_if(F.col("label") == 1).alias("ones"))
    blocks = _kept(_blocks(counts), "forest_rows")
    size = blocks.agg(F.sum("size")).first()[0]
    blocks = blocks.repartition(max(spark.sparkContext.defaultParallelism, size // 200_000), "block")
    trunks, gains = _trunks(blocks, size, trees, len(features), bins, levels, least, seed)

    def deal(batches):
        for block, tree, codes, zeros, ones in _samples(batches, range(trees), seed):
            trunk = trunks[tree]
            ends = trunk.ends(codes)
            some = np.flatnonzero(trunk.rows[ends] > 0)
            some = some[np.argsort(ends[some], kind="stable")]
            parts = np.split(some, np.flatnonzero(np.diff(ends[some])) + 1) if len(some) else []
            yield pa.RecordBatch.from_pylist([{
                "tree": tree, "node": int(ends[at[0]]), "block": block, "places": at.astype(np.uint32).tobytes(), "codes": codes[at].tobytes(),
                "zeros": _packed(zeros[at]), "ones": _packed(ones[at])} for at in parts], dealt)

    def finish(key, table):
        tree, node = (k.as_py() for k in key)
        table = table.sort_by("block")
        sizes = [len(places) // 4 for places in table["places"].to_pylist()]
        codes = np.frombuffer(b"".join(table["codes"].to_pylist()), np.uint8).reshape(sum(sizes), -1)
        zeros, ones = (np.concatenate([_unpacked(*x) for x in zip(table[name].to_pylist(), sizes)]).astype(float) for name in ("zeros", "ones"))
        votes, own = grow(codes, zeros, ones, levels - int(trunks[tree].depth[node]), least, bins, np.random.default_rng([seed, tree, node]))
        votes = [x.tobytes() for x in np.split(votes, np.cumsum(sizes)[:-1])]
        return pa.table({"tree": table["tree"], "block": table["block"], "places": table["places"], "votes": pa.array(votes, pa.binary()),
                         "gains": pa.array([own.tolist()] + [None] * (len(sizes) - 1), pa.list_(pa.float64()))})

    def vote(block, branches):
        codes = np.frombuffer(block["codes"][0].as_py(), np.uint8).reshape(block["size"][0].as_py(), -1)
        total = sum(trunk.vote[trunk.ends(codes)] for trunk in trunks)
        for places, votes in zip(branches["places"], branches["votes"]):
            total[np.frombuffer(places.as_py(), np.uint32)] += np.frombuffer(votes.as_py(), np.float32)
        return pa.table({"code": pa.array([code.tobytes() for code in codes], pa.binary()), "score": total / trees})

    dealt = pa.schema([("tree", pa.int32()), ("node", pa.int64()), ("block", pa.int64()), *((x, pa.binary()) for x in ("places", "codes", "zeros", "ones"))])
    branches = _kept(blocks.mapInArrow(deal, "tree int, node long, block long, places binary, codes binary, zeros binary, ones binary")
                     .groupBy("tree", "node").applyInArrow(finish, "tree int, block long, places binary, votes binary, gains array<double>"), "forest_branches")
    for tree, feature, gain in branches.select("tree", F.posexplode("gains")).groupBy("tree", "pos").agg(F.sum("col")).collect():
        gains[tree, feature] += gain
    shares = (gains / np.maximum(gains.sum(1, keepdims=True), 1e-300)).sum(0)
    scores = blocks.groupBy("block").cogroup(branches.groupBy("block")).applyInArrow(vote, "code binary, score double")
    return Forest(features, cuts, scores, shares / max(shares.sum(), 1e-300))

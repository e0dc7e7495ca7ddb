"""Product quantization: vectors as short codes, with codebooks fitted by dual-tree Lloyd rounds.

Vectors are cut into parts, and each part gets a codebook. Per block of vectors
and part position there is a tree in which close parts are neighbours; another
tree holds the codebook's entries. Both are walked together: bounding boxes of a
node of parts and a node of entries give the least and the greatest distance
between them, and a combination that is farther than another one's greatest
distance is dropped. A node with one entry left is assigned whole, by its cached
sum. Only leaves that stay undecided compare their parts, in exact integers.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.llm.tables import read_table, written
from dealscope.llm.vectors import matrix, squared_distances, whole_vectors
from dealscope.operators.joins import broadcast_if_small

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024
LEAF = 32


def tree_order(points: np.ndarray, leaf: int = LEAF) -> np.ndarray:
    """An order of the points in which every aligned run of ``leaf`` times a power of two is a tree node."""
    order, todo = np.arange(len(points)), [(0, len(points))]
    while todo:
        first, last = todo.pop()
        if last - first > leaf:
            half = leaf
            while 2 * half < last - first:
                half *= 2
            some = points[order[first:last]]
            widest = some[:, np.ptp(some, axis=0).argmax()]
            order[first:last] = order[first:last][np.argpartition(widest, half)]
            todo += [(first, first + half), (first + half, last)]
    return order


class Tree:
    """Bounding boxes, sums and sizes of the nodes over ordered points; level 0 has the leaves."""

    def __init__(self, points: np.ndarray, leaf: int = LEAF):
        self.points, self.leaf = points, leaf
        starts = np.arange(0, len(points), leaf)
        sizes = np.diff(np.append(starts, len(points)))
        self.levels = [[f.reduceat(points, starts, axis=0) for f in (np.minimum, np.maximum, np.add)] + [sizes]]
        while len(self.levels[-1][3]) > 1:
            pairs = np.arange(0, len(self.levels[-1][3]), 2)
            self.levels.append([f.reduceat(x, pairs, axis=0) for f, x in zip((np.minimum, np.maximum, np.add, np.add), self.levels[-1])])

    def span(self, level: int, node: int) -> slice:
        return slice(node * self.leaf << level, (node + 1) * self.leaf << level)


def _children(nodes: np.ndarray, level: list) -> tuple[np.ndarray, np.ndarray]:
    """(position in ``nodes``, child) of the children of each node, given the level below."""
    both = np.stack([2 * nodes, 2 * nodes + 1], 1)
    real = both < len(level[3])
    return np.repeat(np.arange(len(nodes)), real.sum(1)), both[real]


def settle(parts: Tree, entries: Tree, numbers: np.ndarray):
    """Walk both trees: yields (level, nodes, their entries) for whole nodes, and (leaf, candidates) for undecided leaves.

    ``entries`` has one entry for each leaf, ``numbers`` their places in the codebook.
    """
    p_level, e_level = len(parts.levels) - 1, len(entries.levels) - 1
    node, entry = np.zeros(1, np.int64), np.zeros(1, np.int64)
    while True:
        (low, high, *_), (e_low, e_high, *_) = parts.levels[p_level], entries.levels[e_level]
        gap = np.maximum(0, np.maximum(low[node] - e_high[entry], e_low[entry] - high[node]))
        reach = np.maximum(high[node] - e_low[entry], e_high[entry] - low[node])
        least, most = (gap * gap).sum(1), (reach * reach).sum(1)
        firsts = np.flatnonzero(np.diff(node, prepend=-1))
        counts = np.diff(np.append(firsts, len(node)))
        left = least <= np.repeat(np.minimum.reduceat(most, firsts), counts)
        node, entry = node[left], entry[left]
        if e_level == 0:
            firsts = np.flatnonzero(np.diff(node, prepend=-1))
            counts = np.diff(np.append(firsts, len(node)))
            whole = firsts[counts == 1]
            yield p_level, node[whole], numbers[entry[whole]]
            open_ = np.repeat(counts > 1, counts)
            node, entry = node[open_], entry[open_]
            if not len(node):
                return
            if p_level == 0:
                firsts = np.flatnonzero(np.diff(node, prepend=-1))
                for leaf, some in zip(node[firsts], np.split(numbers[entry], firsts[1:])):
                    yield None, int(leaf), np.sort(some)
                return
        else:
            at, entry = _children(entry, entries.levels[e_level - 1])
            node, e_level = node[at], e_level - 1
        if p_level:
            at, node = _children(node, parts.levels[p_level - 1])
            entry, p_level = entry[at], p_level - 1
            order = np.argsort(node, kind="stable")
            node, entry = node[order], entry[order]


def entry_tree(book: np.ndarray) -> tuple[Tree, np.ndarray]:
    numbers = tree_order(book, 1)
    return Tree(book[numbers], 1), numbers


def part_sums(parts: Tree, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(sizes, sums) of the parts that are nearest to each entry."""
    sizes, sums = np.zeros(len(book), np.int64), np.zeros_like(book)
    for level, nodes, chosen in settle(parts, *entry_tree(book)):
        if level is None:
            some = parts.points[parts.span(0, nodes)]
            codes = chosen[squared_distances(some, book[chosen]).argmin(1)]
            sizes += np.bincount(codes, minlength=len(book))
            np.add.at(sums, codes, some)
        else:
            np.add.at(sizes, chosen, parts.levels[level][3][nodes])
            np.add.at(sums, chosen, parts.levels[level][2][nodes])
    return sizes, sums


def part_codes(parts: Tree, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(nearest entry, squared distance) of every part, in the tree's order."""
    codes = np.zeros(len(parts.points), np.int64)
    for level, nodes, chosen in settle(parts, *entry_tree(book)):
        if level is None:
            at = parts.span(0, nodes)
            codes[at] = chosen[squared_distances(parts.points[at], book[chosen]).argmin(1)]
        else:
            for node, entry in zip(nodes.tolist(), chosen):
                codes[parts.span(level, node)] = entry
    return codes, ((parts.points - book[codes]) ** 2).sum(1)


BLOCKS = "ids array<long>, labels array<int>, points array<int>, orders array<int>"


def _blocks(points: DataFrame, parts: int) -> DataFrame:
    """The vectors in blocks, each with the tree order of every part; made once, read by every round."""
    def pack(batches):
        for batch in batches:
            if batch.num_rows:
                rows = matrix(batch["point"])
                orders = np.concatenate([tree_order(x) for x in np.split(rows, parts, 1)])
                lists = [batch["vec_id"].to_pylist(), batch["label"].to_pylist(), rows.ravel(), orders]
                kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int32()]
                yield pa.RecordBatch.from_arrays([pa.array([x], pa.list_(k)) for x, k in zip(lists, kinds)], ["ids", "labels", "points", "orders"])

    return written(points.select(F.col("vec_id").cast("long"), F.col("label").cast("int"), "point").mapInArrow(pack, BLOCKS), "code_blocks")


def _trees(batch: pa.RecordBatch, row: int, parts: int) -> tuple[np.ndarray, list[Tree]]:
    orders = batch["orders"][row].values.to_numpy().reshape(parts, -1)
    points = batch["points"][row].values.to_numpy().astype(np.int64).reshape(orders.shape[1], -1)
    return orders, [Tree(x[order]) for x, order in zip(np.split(points, parts, 1), orders)]


def fit_codebooks(blocks: DataFrame, books: np.ndarray, rounds: int) -> np.ndarray:
    """``books`` (part, entry, component) after Lloyd rounds over all blocks."""
    def sums(batches, books):
        sizes, total = np.zeros(books.shape[:2], np.int64), np.zeros_like(books)
        for batch in batches:
            for row in range(batch.num_rows):
                for part, tree in enumerate(_trees(batch, row, len(books))[1]):
                    found = part_sums(tree, books[part])
                    sizes[part] += found[0]
                    total[part] += found[1]
        part, entry = np.nonzero(sizes)
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array(sizes[part, entry]), pa.array(list(total[part, entry]), pa.list_(pa.int64()))],
                                         ["part", "entry", "size", "sums"])

    for _ in range(rounds):
        found = blocks.mapInArrow(lambda batches, books=books: sums(batches, books), "part long, entry long, size long, sums array<long>")
        totals = [F.sum(F.col("sums")[n]).alias(f"sum_{n}") for n in range(books.shape[2])]
        books = books.copy()
        for r in found.groupBy("part", "entry").agg(F.sum("size").alias("size"), *totals).collect():  # a row for each entry
            books[r.part, r.entry] = [r[f"sum_{n}"] // r["size"] for n in range(books.shape[2])]
    return books


def encode(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, label, code, error) of every usable vector, and the codebooks (part, entry, component).

    code has two hex digits for each part: the nearest entry, of equally near
    ones the first. error is the squared distance over all parts. Unusable rows
    are left out (see whole_vectors), and so are vectors whose length isn't the
    most frequent one that ``parts`` divides. Codebooks start as the parts of the
    vectors with the smallest ids (null ids last, equal ids by their components);
    fewer vectors than ``entries`` make fewer entries, none an empty result.
    """
    points = whole_vectors(vectors, scale)
    sized = points.groupBy(F.size("point").alias("length")).count().where(f"length > 0 and length % {parts} = 0")
    length = sized.orderBy(F.desc("count"), F.desc("length")).first()
    if length is None:
        return points.limit(0).select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error")), np.zeros((parts, 0, 0), np.int64)
    points = points.where(F.size("point") == length.length)
    first = points.orderBy(F.col("vec_id").asc_nulls_last(), "point").limit(entries).select("point").collect()
    books = np.stack(np.split(np.array([r.point for r in first], np.int64), parts, 1))
    blocks = _blocks(points, parts)
    books = fit_codebooks(blocks, books, rounds)

    def codes(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                orders, trees = _trees(batch, row, parts)
                found, error = np.zeros(orders.shape, np.int64), np.zeros(orders.shape[1], np.int64)
                for part, (order, tree) in enumerate(zip(orders, trees)):
                    found[part, order], far = part_codes(tree, books[part])
                    error[order] += far
                text = [bytes(x).hex() for x in found.T.astype(np.uint8)]
                yield pa.RecordBatch.from_arrays([batch["ids"][row].values, batch["labels"][row].values, pa.array(text, pa.string()), pa.array(error)],
                                                 ["vec_id", "label", "code", "error"])

    return written(blocks.mapInArrow(codes, "vec_id long, label int, code string, error long"), "codes"), books


def with_label_error(coded: DataFrame, books: np.ndarray) -> DataFrame:
    """Each vector's code and error with the error summed over its label and the codebooks' digest."""
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    sums = written(coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")), "label_errors")
    return coded.join(broadcast_if_small(sums), coded["label"].eqNullSafe(F.col("of_label"))) \
        .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding as a code of four bytes, with its error."""
    return with_label_error(*encode(read_table(spark, data_dir, "embeddings")))

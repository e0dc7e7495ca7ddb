"""Clusters and codes of vectors against plain versions that compare everything with everything."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from dealscope.llm import centroid_clusters, vector_codes
from dealscope.llm.vectors import squared_distances

SCHEMA = "vec_id long, embedding array<float>, label int, point int, cluster string, error string"


def rows(count: int, length: int, seed: int = 1) -> list[tuple]:
    """Vectors around a few centres, a third of them the same one, and unusable ones."""
    dice = np.random.default_rng(seed)
    centres = dice.normal(0, 0.3, (7, length))
    found = [(n, (centres[n % 7] + dice.normal(0, 0.1, length)).tolist(), n % 5 or None) for n in range(count)]
    found += [(count + n, centres[0].tolist(), 1) for n in range(count // 2)]
    odd = [None, [], [0.1] * (length - 1), [None] + [0.1] * (length - 1), [float("nan")] * length, [float("inf")] * length, [3e38] * length]
    found += [(10_000 + n, v, None) for n, v in enumerate(odd)]
    random.Random(seed).shuffle(found)
    return [(*r, 1, "c", "e") for r in found]


def usable(table: list[tuple], length: int, scale: int) -> dict[int, np.ndarray]:
    good = {r[0]: r[1] for r in table if r[1] is not None and len(r[1]) == length and all(x is not None and abs(x) < 1e6 for x in r[1])}
    return {n: np.floor(np.float32(v).astype(float) * scale).astype(np.int64) for n, v in good.items()}


def nearest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found = ((points[:, None] - centres[None]) ** 2).sum(2)
    return found.argmin(1), found.min(1)


def means(points: np.ndarray, chosen: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.array([points[chosen == n].sum(0) // (chosen == n).sum() if (chosen == n).any() else c for n, c in enumerate(centres)])


def test_clusters_equal_full_comparison(spark):
    table = rows(600, 64)
    points = usable(table, 64, 64)
    ids = sorted(points, key=lambda n: hashlib.sha256(f"1:{n}".encode()).hexdigest())
    all_points, centres = np.array([points[n] for n in ids]), np.array([points[n] for n in ids[:16]])
    for _ in range(3):
        centres = means(all_points, nearest(all_points, centres)[0], centres)
    chosen, far = nearest(all_points, centres)
    found = centroid_clusters.with_inertia(*centroid_clusters.cluster(spark.createDataFrame(table, SCHEMA))).collect()
    assert {r.vec_id: (r.cluster, r.distance) for r in found} == {n: (c, d) for n, c, d in zip(ids, chosen.tolist(), far.tolist())}
    for r in found:
        assert r.inertia == far.sum() and r.cluster_inertia == far[chosen == r.cluster].sum()
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centres[r.cluster].tolist())).encode()).hexdigest()


def test_no_point_of_the_sphere_comes_closer_than_the_loosening():
    dice = np.random.default_rng(4)
    less = 0
    for _ in range(300):
        old = dice.integers(-50, 50, (5, 3))
        new = old + dice.integers(-9, 9, (5, 3))
        radius = dice.uniform(0, 40, 5)
        bound = centroid_clusters.loosening(old, new, radius)
        inside = dice.normal(0, 1, (200, 3))
        inside *= (radius[0] * dice.uniform(0, 1, 200) / np.linalg.norm(inside, axis=1))[:, None]
        nearer = [np.linalg.norm(old[0] + inside - old[j], axis=1) - np.linalg.norm(old[0] + inside - new[j], axis=1) for j in range(1, 5)]
        assert np.max(nearer) <= bound[0] + 1e-9
        less += bound[0] < np.linalg.norm(new - old, axis=1)[1:].max() - 1e-9
    assert less > 50


def test_most_vectors_are_not_compared_with_every_centroid(monkeypatch):
    points = np.concatenate([np.random.default_rng(n).normal(300 * n, 20, (500, 8)) for n in range(4)]).astype(np.int64)
    centres = points[[0, 500, 1000, 1500]]
    chosen, far, bound = centroid_clusters.assign(points, centres, np.zeros(2000, np.int64), np.zeros(2000))
    moved = means(points, chosen, centres)
    radius = np.array([np.sqrt(far[chosen == n].max()) for n in range(4)])
    seen = []
    monkeypatch.setattr(centroid_clusters, "squared_distances", lambda p, c: seen.append(len(p)) or squared_distances(p, c))
    again = centroid_clusters.assign(points, moved, chosen, bound - centroid_clusters.loosening(centres, moved, radius)[chosen])
    assert (again[0] == nearest(points, moved)[0]).all() and sum(seen) < 20


def test_codes_equal_full_comparison(spark):
    table = rows(700, 16)
    points = usable(table, 16, 1024)
    ids = sorted(points)
    all_points = np.array([points[n] for n in ids])
    codes, error, books = [], 0, []
    for part in np.split(all_points, 4, 1):
        book = part[:256]
        for _ in range(4):
            book = means(part, nearest(part, book)[0], book)
        chosen, far = nearest(part, book)
        codes.append(chosen)
        error = error + far
        books.append(book)
    digest = hashlib.sha256(",".join(map(str, np.array(books).ravel().tolist())).encode()).hexdigest()
    found = vector_codes.with_label_error(*vector_codes.encode(spark.createDataFrame(table, SCHEMA))).collect()
    expected = {n: ("".join(f"{c[k]:02x}" for c in codes), int(error[k])) for k, n in enumerate(ids)}
    assert {r.vec_id: (r.code, r.error) for r in found} == expected
    labels = {r[0]: r[2] for r in table}
    for r in found:
        assert r.codebooks_sha256 == digest
        assert r.label_error == sum(e for n, (_, e) in expected.items() if labels[n] == labels[r.vec_id])


def test_far_nodes_are_assigned_whole():
    dice = np.random.default_rng(5)
    parts = np.concatenate([dice.normal(1000 * n, 5, (256, 4)) for n in range(4)]).astype(np.int64)
    book = parts[[0, 256, 512, 768]]
    tree = vector_codes.Tree(parts[vector_codes.tree_order(parts)])
    steps = list(vector_codes.settle(tree, *vector_codes.entry_tree(book)))
    assert all(level is not None for level, *_ in steps) and sum(len(nodes) for _, nodes, _ in steps) == 4
    assert vector_codes.part_sums(tree, book)[0].tolist() == [256] * 4


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(None, [0.5] * 64, None, 1, "", ""), (3, [0.25] * 64, 2, 1, "", ""), (3, [0.25] * 64, 2, 1, "", "")], SCHEMA)
    assert sorted(r.distance for r in centroid_clusters.with_inertia(*centroid_clusters.cluster(few)).collect()) == [0, 0, 0]
    assert sorted(r.code for r in vector_codes.with_label_error(*vector_codes.encode(few)).collect()) == ["00000000", "00000000", "02020202"]
    none = few.where("vec_id = 9")
    assert centroid_clusters.with_inertia(*centroid_clusters.cluster(none)).count() == 0
    assert vector_codes.with_label_error(*vector_codes.encode(none)).count() == 0

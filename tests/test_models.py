"""Churn and segmentation: guards, invariants and the naming rule."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dealscope.operators import churn, segments
from dealscope.plans import churn as churn_jobs
from dealscope.plans import segments as segment_jobs
from dealscope.plans.common import published_deals


def _profile(spark, rows):
    return spark.createDataFrame(rows, "_cluster int, Total_Revenue double, Avg_Usage_Hours double")


def test_naming_score_tie_goes_to_lowest_cluster(spark):
    names = segments.name_segments(_profile(spark, [(0, 100.0, 50.0), (1, 900.0, 80.0), (2, 700.0, 200.0),
                                                    (3, 800.0, 120.0)]))
    assert {r._cluster: r.Segment for r in names.collect()} == {
        0: "Small Accounts", 1: "Champions", 2: "Growth Accounts", 3: "At Risk"}


def test_naming_uses_average_rank_on_ties(spark):
    names = segments.name_segments(_profile(spark, [(0, 950.0, 50.0), (1, 900.0, 100.0), (2, 100.0, 300.0),
                                                    (3, 900.0, 200.0)]))
    assert {r._cluster: r.Segment for r in names.collect()} == {
        0: "At Risk", 1: "Growth Accounts", 2: "Small Accounts", 3: "Champions"}


def test_naming_needs_four_clusters(spark):
    with pytest.raises(ValueError, match="exactly 4"):
        segments.name_segments(_profile(spark, [(0, 1.0, 1.0), (1, 2.0, 2.0)]))


def test_standardized_columns_have_unit_population_deviation(spark, small_dir):
    z = segment_jobs.standardize_customers(spark, small_dir)
    stats = z.agg(*[F.avg(c).alias(f"m_{c}") for c in ("z_revenue", "z_seats", "z_usage", "z_deals")],
                  *[F.stddev_pop(c).alias(f"s_{c}") for c in ("z_revenue", "z_seats", "z_usage", "z_deals")]).first()
    for c in ("z_revenue", "z_seats", "z_usage", "z_deals"):
        assert abs(stats[f"m_{c}"]) < 1e-9
        assert abs(stats[f"s_{c}"] - 1) < 1e-9 or stats[f"s_{c}"] == 0


def test_kmeans_segmentation_laws(spark, small_dir):
    seg = segment_jobs.customer_segmentation(spark, small_dir).cache()
    names = {r.Segment for r in seg.select("Segment").distinct().collect()}
    assert names == set(segments.SEGMENT_ORDER)
    customers = segment_jobs.customer_features(spark, small_dir)
    assert seg.count() == customers.count()
    means = {r.Segment: r.m for r in seg.groupBy("Segment").agg(F.avg("Total_Revenue").alias("m")).collect()}
    assert min(means, key=means.get) == "Small Accounts"
    # Every customer is nearest to its own cluster's mean.
    z = segment_jobs.standardize_customers(spark, small_dir)
    clusters = segments.kmeans_customer_clusters(z)
    points = z.join(clusters, "Customer_Name")
    cols = list(segments.Z_COLUMNS.values())
    centers = {r.cluster: [r[c] for c in cols] for r in points.groupBy("cluster").agg(
        *[F.avg(c).alias(c) for c in cols]).collect()}
    for r in points.collect():
        own = sum((r[c] - centers[r.cluster][i]) ** 2 for i, c in enumerate(cols))
        best = min(sum((r[c] - center[i]) ** 2 for i, c in enumerate(cols)) for center in centers.values())
        assert own <= best + 1e-9


def test_segment_revenue_sums_to_total(spark, small_dir):
    total = segment_jobs.customer_features(spark, small_dir).agg(F.sum("Total_Revenue")).first()[0]
    by_segment = segment_jobs.segment_revenue(spark, small_dir).agg(F.sum("Total_Revenue")).first()[0]
    assert total == by_segment


def test_churn_scoring_and_drivers(spark, small_dir):
    scored = churn_jobs.churn_scoring(spark, small_dir)
    training = churn_jobs.churn_training_set(spark, small_dir)
    joined = scored.join(training.select("row_seq", "label"), "row_seq")
    agree = joined.agg(F.avg((F.col("Churn_Predicted") == F.col("label").cast("int")).cast("double"))).first()[0]
    assert joined.count() == training.count()
    assert agree >= 0.9
    drivers = churn_jobs.churn_drivers(spark, small_dir).collect()
    assert len(drivers) == 8 and abs(sum(r.Importance for r in drivers) - 1) < 1e-6
    assert all(r.Importance >= 0 for r in drivers)


def test_churn_guard_needs_two_classes(spark, small_dir):
    won = churn.won_deals(published_deals(spark, small_dir)).where(F.col("Churn_Risk") == "Low")
    with pytest.raises(ValueError, match="one Churn_Risk class"):
        churn.fit_churn_model(churn.churn_training_set(won))


def test_holdout_evaluation_bounds(spark, small_dir):
    result = churn_jobs.evaluate_churn(spark, small_dir).first()
    won = churn_jobs.churn_training_set(spark, small_dir)
    n = won.count()
    assert 0.15 * n <= result.test_rows <= 0.25 * n
    assert result.tp + result.fp + result.tn + result.fn == result.test_rows
    positives = result.tp + result.fn
    majority = max(positives, result.test_rows - positives) / result.test_rows
    assert result.accuracy >= majority


def _lloyd_inertia(points, seed, k=4, iterations=300):
    """Inertia of one k-means++ run with Lloyd iterations (plain NumPy, for checking)."""
    import numpy as np
    rng = np.random.default_rng(seed)
    centers = [points[rng.integers(len(points))]]
    for _ in range(1, k):
        d2 = np.min(((points[:, None, :] - np.array(centers)[None]) ** 2).sum(-1), axis=1)
        centers.append(points[rng.choice(len(points), p=d2 / d2.sum())])
    centers = np.array(centers)
    for _ in range(iterations):
        labels = ((points[:, None, :] - centers[None]) ** 2).sum(-1).argmin(1)
        moved = np.array([points[labels == j].mean(0) if (labels == j).any() else centers[j] for j in range(k)])
        if np.allclose(moved, centers):
            break
        centers = moved
    labels = ((points[:, None, :] - centers[None]) ** 2).sum(-1).argmin(1)
    return float(((points - centers[labels]) ** 2).sum())


def test_kmeans_inertia_near_best_of_ten_restarts(spark, small_dir):
    import numpy as np
    z = segment_jobs.standardize_customers(spark, small_dir)
    cols = list(segments.Z_COLUMNS.values())
    clusters = segments.kmeans_customer_clusters(z)
    rows = z.join(clusters, "Customer_Name").collect()
    points = np.array([[r[c] for c in cols] for r in rows])
    labels = np.array([r.cluster for r in rows])
    ours = sum(float(((points[labels == j] - points[labels == j].mean(0)) ** 2).sum()) for j in set(labels))
    best = min(_lloyd_inertia(points, seed) for seed in range(10))
    assert ours <= 1.02 * best

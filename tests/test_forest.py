"""The random forest: complete trees, whatever part of them is split by histograms."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dealscope.operators import churn, forest


def made_up(count: int, seed: int = 1) -> list[tuple]:
    """Rows whose label hangs on ``a`` and ``b`` together, never on ``noise``."""
    dice = random.Random(seed)
    rows = [(n, dice.random() * 100, dice.randrange(6), dice.random()) for n in range(count)]
    return [(n, a, float(b), noise, float((a > 40) != (b > 2))) for n, a, b, noise in rows]


@pytest.mark.parametrize("branch", [100, 250_000])
def test_trees_are_complete_and_score_rows_without_label(spark, monkeypatch, branch):
    monkeypatch.setattr(forest, "ROWS_PER_BRANCH", branch)
    rows = spark.createDataFrame(made_up(3000), "id long, a double, b double, noise double, truth double") \
        .withColumn("label", F.when(F.col("id") % 5 > 0, F.col("truth")))
    model = forest.fit_forest(rows, ["a", "b", "noise"], trees=20)
    scored = model.score(rows).collect()
    assert len(scored) == 3000
    known, unseen = [r for r in scored if r.label is not None], [r for r in scored if r.label is None]
    assert sum((r.score > 0.5) == r.truth for r in known) >= 0.97 * len(known)
    assert sum((r.score > 0.5) == r.truth for r in unseen) >= 0.93 * len(unseen)
    assert abs(sum(model.importances) - 1) < 1e-9 and model.importances[2] < min(model.importances[:2])


def test_drivers_need_no_tree_on_the_driver(spark):
    rows = spark.createDataFrame(made_up(500), "row_seq long, a double, b double, noise double, label double")
    features = rows.select("row_seq", "label", *[F.col("a" if c == "Seats" else "noise").alias(c) for c in churn.FEATURES])
    model = churn.fit_churn_model(features, num_trees=5)
    drivers = churn.churn_drivers(spark, model).collect()
    assert len(drivers) == 8 and drivers[0].Feature == "Number of Seats"
    assert not any(hasattr(model, name) for name in ("trees", "stages"))


def test_test_rows_are_hidden_from_the_forest(spark):
    """Labels that nothing explains can be learned by heart, but not guessed for test rows."""
    dice = random.Random(3)
    rows = [(n, f"D{n}", "made up", float(dice.random() < 0.5), *[dice.random() for _ in churn.FEATURES]) for n in range(3000)]
    training = spark.createDataFrame(rows, f"row_seq long, Deal_ID string, Customer_Name string, label double, {', '.join(f'{c} double' for c in churn.FEATURES)}")
    result = churn.evaluate_churn(training, num_trees=20).first()
    assert result.test_rows == training.where(churn.held_out()).count() > 450
    assert 0.4 < result.accuracy < 0.6
    scored = churn.score_churn(churn.fit_churn_model(training, num_trees=20), training)
    assert scored.where(F.col("Churn_Predicted") == F.col("label")).count() > 2800


def test_packed_rows_are_read_a_few_at_a_time(spark, monkeypatch):
    monkeypatch.setattr(forest, "BYTES_AT_ONCE", 100_000)
    rows = spark.range(0, 1000, numPartitions=1).select(F.randstr(5000, 1).cast("binary").alias("packed"))
    (path,) = forest._kept(rows, "packed_rows").inputFiles()
    file = pq.ParquetFile(path.removeprefix("file://"))
    assert max(file.metadata.row_group(n).num_rows for n in range(file.num_row_groups)) <= 200

"""Churn jobs: training set, fitted forest, drivers, evaluation and risk lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealscope.operators import churn
from dealscope.plans.common import published_deals


def _won(spark: SparkSession, landing_dir: str) -> DataFrame:
    return churn.won_deals(published_deals(spark, landing_dir))


def churn_training_set(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Feature table of won deals with the high-risk label."""
    return churn.churn_training_set(_won(spark, landing_dir)).drop("Deal_ID", "Customer_Name")


# Fitted forests of this process, keyed by application, landing folder, the
# published table they were trained on, and the depth.
_MODELS: dict[tuple, tuple[DataFrame, object]] = {}


def _trained(spark: SparkSession, landing_dir: str, max_depth: int):
    """Training rows and the forest fitted on them, fitted once per published table."""
    deals = published_deals(spark, landing_dir)
    key = (spark.sparkContext.applicationId, landing_dir.rstrip("/"), tuple(deals.inputFiles()), max_depth)
    if key not in _MODELS:
        training = churn.churn_training_set(churn.won_deals(deals)).checkpoint(eager=True)
        _MODELS[key] = (training, churn.fit_churn_model(training, max_depth=max_depth))
    return _MODELS[key]


def churn_scoring(spark: SparkSession, landing_dir: str, max_depth: int = churn.MAX_DEPTH) -> DataFrame:
    """Won deals with the forest's in-sample high-risk prediction."""
    training, model = _trained(spark, landing_dir, max_depth)
    return churn.score_churn(model, training).drop("label")


def churn_drivers(spark: SparkSession, landing_dir: str, max_depth: int = churn.MAX_DEPTH) -> DataFrame:
    """The forest's feature importances under readable names."""
    _, model = _trained(spark, landing_dir, max_depth)
    return churn.churn_drivers(spark, model)


def run_churn(spark: SparkSession, landing_dir: str, output_dir: str,
              max_depth: int = churn.MAX_DEPTH) -> dict[str, str]:
    """Fit the forest once and write the scored won deals and the feature importances."""
    training, model = _trained(spark, landing_dir, max_depth)
    paths = {"scored": f"{output_dir.rstrip('/')}/churn_scored",
             "drivers": f"{output_dir.rstrip('/')}/churn_drivers"}
    churn.score_churn(model, training).drop("label").write.parquet(paths["scored"])
    churn.churn_drivers(spark, model).write.parquet(paths["drivers"])
    return paths


def evaluate_churn(spark: SparkSession, landing_dir: str, max_depth: int = churn.MAX_DEPTH) -> DataFrame:
    """Held-out confusion counts and accuracy of the forest."""
    training = churn.churn_training_set(_won(spark, landing_dir)).checkpoint(eager=True)
    return churn.evaluate_churn(training, max_depth=max_depth)


def risk_overview(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Deals and revenue per recorded risk level, with the playbook."""
    return churn.risk_overview(_won(spark, landing_dir))


def urgent_accounts(spark: SparkSession, landing_dir: str, n: int = 10) -> DataFrame:
    """Top flagged won deals for outreach (flag: recorded risk 'High')."""
    return churn.urgent_accounts(churn.flagged_won(_won(spark, landing_dir)), n)


def high_risk_accounts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """All flagged won deals by value (flag: recorded risk 'High')."""
    return churn.high_risk_accounts(churn.flagged_won(_won(spark, landing_dir)))

"""Churn risk: a random forest over won deals, its drivers and honest evaluation.

The forest grows on the cluster; the driver holds only its first splits. Won
means Deal_Stage exactly 'Closed Won'; the label is 1 when the recorded
Churn_Risk is exactly 'High'.
"""

from __future__ import annotations

from pyspark.ml.feature import StringIndexer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.operators.forest import Forest, fit_forest
from dealscope.operators.ranking import global_position

CATEGORICAL_FEATURES = ["Product", "License_Type", "Region", "Customer_Segment", "Industry"]
NUMERIC_FEATURES = ["Deal_Value_USD", "Seats", "Usage_Hours_Per_Month"]
FEATURES = CATEGORICAL_FEATURES + NUMERIC_FEATURES

# Readable names of the model features, as the churn page labels them.
FEATURE_LABELS = {
    "Deal_Value_USD": "Deal Value USD",
    "Usage_Hours_Per_Month": "Monthly Usage Hours",
    "Seats": "Number of Seats",
    "License_Type": "License Type",
    "Product": "Product",
    "Region": "Region",
    "Customer_Segment": "Customer Segment",
    "Industry": "Industry",
}

# The three recorded risk levels with the page's playbook label, timeline and action.
RISK_PLAYBOOK = [
    ("High", "High Risk", "Will likely leave within 90 days", "Call immediately, assign senior account manager"),
    ("Medium", "Medium Risk", "Showing early warning signs", "Schedule check-in within 2 weeks"),
    ("Low", "Low Risk", "Stable accounts", "Continue regular communication"),
]

NUM_TREES = 100
SEED = 42
# Levels of a tree, which is practically an unpruned one.
MAX_DEPTH = 30


def won_deals(deals: DataFrame) -> DataFrame:
    """Deals whose Deal_Stage is exactly 'Closed Won'."""
    return deals.where(F.col("Deal_Stage") == "Closed Won")


def churn_training_set(won: DataFrame) -> DataFrame:
    """Feature table of won deals: sorted category indices, numbers coerced, the 0/1 label.

    Each categorical value (null as the text 'None') becomes its 0-based index
    among the column's distinct values over won rows, in code point order; the
    indexer learns only the distinct values, which are few.
    """
    text = won.select("row_seq", "Deal_ID", "Customer_Name",
                      *[F.coalesce(F.col(c), F.lit("None")).alias(f"_{c}") for c in CATEGORICAL_FEATURES],
                      *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in NUMERIC_FEATURES],
                      F.when(F.col("Churn_Risk") == "High", 1.0).otherwise(0.0).alias("label"))
    indexer = StringIndexer(inputCols=[f"_{c}" for c in CATEGORICAL_FEATURES],
                            outputCols=CATEGORICAL_FEATURES, stringOrderType="alphabetAsc")
    indexed = indexer.fit(text).transform(text)
    return indexed.select("row_seq", "Deal_ID", "Customer_Name",
                          *[F.col(c).cast("double").alias(c) for c in FEATURES], "label")


def check_trainable(training: DataFrame) -> None:
    """Fail clearly unless there are won rows of both label classes."""
    row = training.where("label is not null").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("label").alias("classes")).first()
    if row["n"] == 0:
        raise ValueError("No won deals (Deal_Stage 'Closed Won') to train the churn model on")
    if row["classes"] < 2:
        raise ValueError("Only one Churn_Risk class among won deals; the churn model needs two")


def fit_churn_model(training: DataFrame, num_trees: int = NUM_TREES, max_depth: int = MAX_DEPTH,
                    seed: int = SEED) -> Forest:
    """Random forest (Gini, bootstrap, square-root feature subsets) on all training rows.

    Rows without a label are not learned from, but can be scored.
    """
    check_trainable(training)
    return fit_forest(training, FEATURES, trees=num_trees, levels=max_depth, seed=seed)


def score_churn(model: Forest, training: DataFrame) -> DataFrame:
    """Predicted 0/1 churn flag per row (``Churn_Predicted``)."""
    return (model.score(training)
            .select("row_seq", "Deal_ID", "Customer_Name",
                    (F.col("score") > 0.5).cast("int").alias("Churn_Predicted"), "label"))


def churn_drivers(spark: SparkSession, model: Forest) -> DataFrame:
    """The forest's impurity importances under readable names, largest first (eight rows)."""
    rows = [(FEATURE_LABELS[f], float(v)) for f, v in zip(FEATURES, model.importances)]
    table = spark.createDataFrame(rows, "Feature string, Importance double")
    from dealscope.operators.sales import number_rows
    return number_rows(table, F.col("Importance").desc(), F.col("Feature").asc())


def risk_overview(won: DataFrame) -> DataFrame:
    """Deals and revenue per recorded risk level among won deals, with the playbook.

    Always three rows (zeros when a level is absent); other labels drop out.
    The playbook is a three-row literal table, broadcast to the aggregate.
    """
    spark = won.sparkSession
    playbook = spark.createDataFrame(RISK_PLAYBOOK, "Churn_Risk string, label string, timeline string, action string")
    counts = (won.where(F.col("Churn_Risk").isin([r[0] for r in RISK_PLAYBOOK])).groupBy("Churn_Risk")
              .agg(F.count(F.lit(1)).alias("deals"), F.sum("Deal_Value_USD").alias("revenue")))
    return (F.broadcast(playbook).join(counts, "Churn_Risk", "left")
            .select("Churn_Risk", "label",
                    F.coalesce("deals", F.lit(0)).cast("bigint").alias("deals"),
                    F.coalesce("revenue", F.lit(0)).cast("decimal(28,2)").alias("revenue"),
                    "timeline", "action"))


def flagged_won(won: DataFrame) -> DataFrame:
    """Won deals flagged high risk by the stand-in rule: recorded Churn_Risk exactly 'High'."""
    return won.where(F.col("Churn_Risk") == "High")


def urgent_accounts(flagged: DataFrame, n: int = 10) -> DataFrame:
    """The n highest-value flagged deals with usage and renewal date; a customer may repeat."""
    from dealscope.operators.questions import _top_n
    ranked = _top_n(flagged, n, F.col("Deal_Value_USD").desc_nulls_last(), F.col("row_seq").asc())
    return ranked.select("position", "row_seq", "Customer_Name", "Product", "Region", "Deal_Value_USD",
                         "Usage_Hours_Per_Month", "Renewal_Date")


def high_risk_accounts(flagged: DataFrame) -> DataFrame:
    """Every flagged deal by value, numbered with a distributed sort."""
    rows = flagged.select("row_seq", "Customer_Name", "Product", "Region", "Deal_Value_USD",
                          "License_Type", "Churn_Risk", "Seats")
    ranked = global_position(rows, F.col("Deal_Value_USD").desc_nulls_last(), F.col("row_seq").asc())
    return ranked.select("position", "row_seq", "Customer_Name", "Product", "Region", "Deal_Value_USD",
                         "License_Type", "Churn_Risk", "Seats")


def held_out(test_percent: int = 20) -> Column:
    """Whether a row is for testing, by a hash of Deal_ID, so rows of one Deal_ID stay together."""
    return F.pmod(F.xxhash64(F.coalesce(F.col("Deal_ID"), F.lit(""))), F.lit(100)) < test_percent


def evaluate_churn(training: DataFrame, test_percent: int = 20, num_trees: int = NUM_TREES,
                   max_depth: int = MAX_DEPTH, seed: int = SEED) -> DataFrame:
    """Held-out confusion counts and accuracy of the churn forest (one row)."""
    tested = held_out(test_percent)
    # The forest scores the test rows while it grows; their labels are hidden from it.
    model = fit_churn_model(training.withColumn("label", F.when(~tested, F.col("label"))),
                            num_trees=num_trees, max_depth=max_depth, seed=seed)
    scored = score_churn(model, training.where(tested)).select(F.col("Churn_Predicted").alias("p"),
                                                               F.col("label").cast("int").alias("y"))
    counts = scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count_if((F.col("p") == 1) & (F.col("y") == 1)).alias("tp"),
        F.count_if((F.col("p") == 1) & (F.col("y") == 0)).alias("fp"),
        F.count_if((F.col("p") == 0) & (F.col("y") == 0)).alias("tn"),
        F.count_if((F.col("p") == 0) & (F.col("y") == 1)).alias("fn"))
    return counts.withColumn("accuracy", F.try_divide((F.col("tp") + F.col("tn")).cast("double"),
                                                      F.col("test_rows").cast("double")))

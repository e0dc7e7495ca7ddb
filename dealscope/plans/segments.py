"""Segmentation jobs.

``customer_segmentation`` and ``kmeans_customer_clusters`` cluster with
k-means. The reporting jobs (profile, names, summary, revenue, table, points,
churn exposure) also run on the rule-based clusters of
:func:`dealscope.operators.segments.cluster_rule`, a deterministic split by
revenue (500,000) and mean usage (150 hours), so their output is reproducible.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from dealscope.operators import segments
from dealscope.plans.common import published_deals


def customer_features(spark: SparkSession, landing_dir: str) -> DataFrame:
    """One row of features per customer."""
    return segments.customer_features(published_deals(spark, landing_dir))


def standardize_customers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Population z-scores of the customer features."""
    return segments.standardize_customers(customer_features(spark, landing_dir))


def kmeans_customer_clusters(spark: SparkSession, landing_dir: str) -> DataFrame:
    """k-means clusters (best of ten restarts) of the standardized customers."""
    return segments.kmeans_customer_clusters(standardize_customers(spark, landing_dir))


def _rule_clustered(spark: SparkSession, landing_dir: str) -> DataFrame:
    customers = customer_features(spark, landing_dir)
    return customers.withColumn("_cluster", segments.cluster_rule(customers))


def _rule_segmented(spark: SparkSession, landing_dir: str) -> DataFrame:
    # Naming the clusters and attaching the names both read the customers, so these are written once.
    clustered = _rule_clustered(spark, landing_dir).checkpoint()
    names = segments.name_segments(segments.cluster_profile(clustered))
    return segments.attach_segments(clustered, names)


def cluster_profile(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Rounded feature means and customer count per rule cluster."""
    return segments.cluster_profile(_rule_clustered(spark, landing_dir))


def name_segments(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Business names of the four rule clusters."""
    return segments.name_segments(cluster_profile(spark, landing_dir))


def segment_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per segment: means, count, position and playbook."""
    return segments.segment_summary(_rule_segmented(spark, landing_dir))


def segment_revenue(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Total revenue and customers per segment."""
    return segments.segment_revenue(_rule_segmented(spark, landing_dir))


def customer_segments(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every customer with its segment, by revenue."""
    return segments.customer_segments(_rule_segmented(spark, landing_dir))


def segment_points(spark: SparkSession, landing_dir: str,
                   chosen: Sequence[str] = ("Champions", "At Risk")) -> DataFrame:
    """Scatter points of the chosen segments."""
    deals = published_deals(spark, landing_dir)
    return segments.segment_points(_rule_segmented(spark, landing_dir), list(chosen),
                                   has_usage="Usage_Hours_Per_Month" in deals.columns)


def segment_churn_exposure(spark: SparkSession, landing_dir: str) -> DataFrame:
    """High-risk won revenue per segment."""
    deals = published_deals(spark, landing_dir)
    return segments.segment_churn_exposure(deals, _rule_segmented(spark, landing_dir))


def _kmeans_segmented(spark: SparkSession, landing_dir: str) -> DataFrame:
    customers = customer_features(spark, landing_dir).checkpoint(eager=True)
    clusters = segments.kmeans_customer_clusters(segments.standardize_customers(customers))
    clustered = customers.join(clusters.withColumnRenamed("cluster", "_cluster"), "Customer_Name")
    names = segments.name_segments(segments.cluster_profile(clustered))
    return segments.attach_segments(clustered, names)


def customer_segmentation(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every customer's k-means segment with its unscaled features."""
    return _kmeans_segmented(spark, landing_dir).select(
        "Customer_Name", "Segment", "Total_Revenue", "Deal_Count", "Total_Seats", "Avg_Usage_Hours")


def run_segmentation(spark: SparkSession, landing_dir: str, output_dir: str) -> dict[str, str]:
    """Cluster once and write assignments, segment summary and segment revenue."""
    segmented = _kmeans_segmented(spark, landing_dir).checkpoint(eager=True)
    base = output_dir.rstrip("/")
    outputs = {
        "customer_segments": segmented.select("Customer_Name", "Segment", "Total_Revenue", "Deal_Count",
                                              "Total_Seats", "Avg_Usage_Hours"),
        "segment_summary": segments.segment_summary(segmented),
        "segment_revenue": segments.segment_revenue(segmented),
    }
    paths = {}
    for name, df in outputs.items():
        paths[name] = f"{base}/{name}"
        df.write.parquet(paths[name])
    return paths

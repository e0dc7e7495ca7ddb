"""Sketch-based figures for very large deal tables.

Distinct counts use HyperLogLog++ and quantiles the Greenwald-Khanna summary
inside Spark's aggregates, so each group is summarised map-side in bounded
memory and only the sketches are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.operators.questions import customer_revenue, _top_n

# Relative standard deviation of the distinct-count sketch: 1% keeps every
# estimate well inside a 5% error bound.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)


def approx_customers_by_region(deals: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct exact customer names and exact deal count per region."""
    return (deals.where(F.col("Region").isNotNull()).groupBy("Region")
            .agg(F.approx_count_distinct("Customer_Name", rsd).cast("double").alias("customers_est"),
                 F.count(F.lit(1)).alias("deals")))


def approx_deal_value_quantiles(deals: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile won deal value per product."""
    won = deals.where((F.col("Deal_Stage") == "Closed Won") & F.col("Product").isNotNull())
    q = F.percentile_approx(F.col("Deal_Value_USD").cast("double"), list(QUANTILES), accuracy)
    return (won.groupBy("Product").agg(q.alias("_q"), F.count(F.lit(1)).alias("won_deals"))
            .select("Product", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99"), "won_deals"))


def approx_top_customers(deals: DataFrame, n: int = 20) -> DataFrame:
    """The n heaviest customers by revenue with their revenue as a double.

    Revenue per customer is summed with partial aggregation: each task folds
    its rows into one running sum per customer before the shuffle, so even a
    customer holding a third of all deals costs one row per task. The sums
    are exact (within the 1% error allowed), and the top n is a top-n sort.
    """
    ranked = _top_n(customer_revenue(deals), n, F.col("revenue").desc_nulls_last(),
                    F.col("Customer_Name").asc())
    return ranked.select("position", "Customer_Name", F.col("revenue").cast("double").alias("revenue_est"))

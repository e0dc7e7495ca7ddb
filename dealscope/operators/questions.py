"""Business questions answered as parameterised queries over the deals.

These are the shapes the ask-data chat and the analysis agent are told to
produce: totals, averages or counts per business dimension, top customers,
side-by-side comparisons, and watch lists. Top-n results use a top-n sort
(``TakeOrderedAndProject``); only the n kept rows are numbered.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealscope.functions.numeric import round_even
from dealscope.operators.ranking import global_position
from dealscope.operators.sales import number_rows, revenue_by_region

REVENUE = "Deal_Value_USD"


def _won_stage() -> Column:
    return F.col("Deal_Stage") == "Closed Won"

AGGREGATES = {"sum": F.sum, "avg": F.avg, "count": F.count}


def _top_n(df: DataFrame, n: int, *order: Column) -> DataFrame:
    """The first n rows in ``order``, numbered 1..n."""
    head = df.orderBy(*order).limit(n)
    return head.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def top_n_by(deals: DataFrame, dims: Sequence[str], measure: str = REVENUE, agg: str = "sum",
             n: int = 10) -> DataFrame:
    """Total, average or count of ``measure`` per combination of ``dims``, largest n first.

    Groups need every dimension non-null; value is a double rounded half to
    even to 2 places; ties go by the dimensions ascending.
    """
    if agg not in AGGREGATES:
        raise ValueError(f"agg must be one of {sorted(AGGREGATES)}, not {agg!r}")
    if "Deal_ID" in dims:
        raise ValueError("group by business dimensions, never by Deal_ID")
    dims = list(dims)
    complete = deals
    for d in dims:
        complete = complete.where(F.col(d).isNotNull())
    grouped = complete.groupBy(*dims).agg(round_even(AGGREGATES[agg](measure).cast("double"), 2).alias("value"))
    ranked = _top_n(grouped, n, F.col("value").desc_nulls_last(), *[F.col(d).asc() for d in dims])
    return ranked.select(*dims, "value", "position")


def customer_revenue(deals: DataFrame) -> DataFrame:
    """Revenue per exact non-null Customer_Name over all stages."""
    return (deals.where(F.col("Customer_Name").isNotNull()).groupBy("Customer_Name")
            .agg(F.sum(REVENUE).cast("decimal(28,2)").alias("revenue")))


def top_customers(deals: DataFrame, n: int = 5) -> DataFrame:
    """The n customers with the highest revenue, ties by name."""
    ranked = _top_n(customer_revenue(deals), n, F.col("revenue").desc_nulls_last(),
                    F.col("Customer_Name").asc())
    return ranked.select("position", "Customer_Name", "revenue")


def compare_products(deals: DataFrame, a: str, b: str) -> DataFrame:
    """Revenue of products ``a`` and ``b`` side by side per region (null where a product has no deal)."""
    rows = deals.where(F.col("Region").isNotNull() & F.col("Product").isin([a, b]))
    return rows.groupBy("Region").agg(
        F.sum(F.when(F.col("Product") == a, F.col(REVENUE))).cast("decimal(28,2)").alias("revenue_a"),
        F.sum(F.when(F.col("Product") == b, F.col(REVENUE))).cast("decimal(28,2)").alias("revenue_b"),
    )


def _snake(text: str) -> str:
    return re.sub(r"[^0-9a-z]+", "_", text.lower()).strip("_")


def license_trend(deals: DataFrame, types: Sequence[str] = ("Subscription", "Perpetual")) -> DataFrame:
    """Revenue per fiscal year and quarter, one column per licence type (``<type>_revenue``)."""
    rows = deals.where(F.col("Fiscal_Year").isNotNull() & F.col("Quarter").isNotNull()
                       & F.col("License_Type").isin(list(types)))
    return rows.groupBy("Fiscal_Year", "Quarter").agg(*[
        F.sum(F.when(F.col("License_Type") == t, F.col(REVENUE))).cast("decimal(28,2)").alias(f"{_snake(t)}_revenue")
        for t in types])


def underperforming_regions(deals: DataFrame) -> DataFrame:
    """Regions with revenue below the plain mean of regional revenues, biggest gap first."""
    regions = revenue_by_region(deals).select("Region", "revenue")
    everywhere = Window.partitionBy()
    # Exact decimal total divided as a double: the mean does not depend on row order.
    mean = F.sum("revenue").over(everywhere).cast("double") / F.count(F.lit(1)).over(everywhere).cast("double")
    with_mean = regions.withColumn("mean_revenue", mean)
    below = (with_mean.where(F.col("revenue").cast("double") < F.col("mean_revenue"))
             .withColumn("gap", F.col("mean_revenue") - F.col("revenue").cast("double")))
    return number_rows(below, F.col("gap").desc(), F.col("Region").asc())


def top_customer_licenses(deals: DataFrame, n: int = 10) -> DataFrame:
    """Deals, seats and revenue per licence type over the top n customers' deals.

    The top customers are at most n rows, so they are broadcast for the semi join.
    """
    top = top_customers(deals, n).select("Customer_Name")
    rows = deals.where(F.col("License_Type").isNotNull()).join(F.broadcast(top), "Customer_Name", "left_semi")
    return rows.groupBy("License_Type").agg(
        F.count(F.lit(1)).alias("deals"),
        F.coalesce(F.sum("Seats"), F.lit(0)).cast("bigint").alias("seats"),
        F.sum(REVENUE).cast("decimal(28,2)").alias("revenue"),
    )


def product_churn_customers(deals: DataFrame, product: str) -> DataFrame:
    """Customers of ``product`` with High-risk deals (any stage): deal count and revenue."""
    rows = deals.where((F.col("Product") == product) & (F.col("Churn_Risk") == "High")
                       & F.col("Customer_Name").isNotNull())
    grouped = rows.groupBy("Customer_Name").agg(F.count(F.lit(1)).alias("high_risk_deals"),
                                                F.sum(REVENUE).cast("decimal(28,2)").alias("revenue"))
    return global_position(grouped, F.col("revenue").desc_nulls_last(), F.col("Customer_Name").asc())


def low_usage_watchlist(deals: DataFrame, max_hours: float = 100, n: int = 10) -> DataFrame:
    """The n highest-value won deals used under ``max_hours`` a month (null usage never qualifies)."""
    rows = deals.where(_won_stage() & (F.col("Usage_Hours_Per_Month") < max_hours))
    ranked = _top_n(rows, n, F.col(REVENUE).desc_nulls_last(), F.col("row_seq").asc())
    return ranked.select("position", "row_seq", "Customer_Name", "Product", REVENUE,
                         "Usage_Hours_Per_Month", "Churn_Risk")


MAX_ROWS = 10
MAX_COLUMNS = 5


def run_query(spark: SparkSession, deals: DataFrame, query: str | Callable[[DataFrame], DataFrame],
              max_rows: int = MAX_ROWS, max_cols: int = MAX_COLUMNS, places: int = 2) -> DataFrame:
    """Run a caller's question on the deals under the answer limits.

    ``query`` is Spark SQL that reads the deals as ``{deals}``, or a function
    from the deals DataFrame to a DataFrame. The answer keeps at most
    ``max_rows`` rows and ``max_cols`` columns, with fractions rounded half to
    even to ``places``. Errors are raised, not swallowed.
    """
    result = spark.sql(query, deals=deals) if isinstance(query, str) else query(deals)
    # Names of unnamed expressions may hold dots or repeat, so columns go by number.
    numbered = result.toDF(*(f"c{k}" for k in range(len(result.columns))))
    cols = []
    for k, (name, kind) in enumerate(result.dtypes[:max_cols]):
        value = F.col(f"c{k}")
        if kind in ("double", "float"):
            value = round_even(value, places)
        elif kind.startswith("decimal"):
            value = F.bround(value, places)
        cols.append(value.alias(name))
    return numbered.select(*cols).limit(max_rows)

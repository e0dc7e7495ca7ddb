"""Sales dashboard figures over the published deals.

Every breakdown is one partial-plus-final hash aggregate on its dimension; the
grouped result has one row per dimension value, so numbering it with an
unpartitioned window sorts only those few rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

REVENUE = "Deal_Value_USD"
DASHBOARD_FILTERS = ("Fiscal_Year", "Region", "Product", "License_Type")


def select_available(df: DataFrame, wanted: Sequence[str], required: Sequence[str] = ()) -> DataFrame:
    """Project the wanted columns that exist (exact, case-sensitive names).

    Fails with a ValueError naming the required columns that are missing.
    """
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"Required columns missing: {', '.join(missing)}")
    return df.select(*[F.col(f"`{c}`") for c in wanted if c in df.columns])


def filter_in_lists(deals: DataFrame, selections: dict[str, Sequence | None]) -> DataFrame:
    """Keep rows whose value is in every given list (exact match; null never matches).

    A ``None`` list filters nothing, an empty list keeps nothing, and a column
    absent from the table is ignored. The predicates reach the Parquet scan.
    """
    out = deals
    for column, values in selections.items():
        if values is None or column not in deals.columns:
            continue
        values = list(values)
        out = out.where(F.col(column).isin(values) if values else F.lit(False))
    return out


def filter_deals(deals: DataFrame, fiscal_years: Sequence[int] | None = None,
                 regions: Sequence[str] | None = None, products: Sequence[str] | None = None,
                 license_types: Sequence[str] | None = None) -> DataFrame:
    """The dashboard's multi-select filters on fiscal year, region, product and licence type."""
    return filter_in_lists(deals, {"Fiscal_Year": fiscal_years, "Region": regions,
                                   "Product": products, "License_Type": license_types})


def number_rows(df: DataFrame, *order: Column) -> DataFrame:
    """Add a 1-based ``position`` in the given order (for small, grouped results)."""
    return df.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def sales_kpis(deals: DataFrame) -> DataFrame:
    """Total revenue over all stages, deal count, total seats and High-risk deal count.

    One row, from one aggregate; sums of no rows are 0. Only the exact label
    'High' counts as high risk.
    """
    return deals.agg(
        F.coalesce(F.sum(REVENUE), F.lit(0)).cast("decimal(28,2)").alias("total_revenue"),
        F.count(F.lit(1)).alias("deals"),
        F.coalesce(F.sum("Seats"), F.lit(0)).cast("bigint").alias("total_seats"),
        F.count_if(F.col("Churn_Risk") == "High").alias("high_risk_deals"),
    )


def revenue_by(deals: DataFrame, dimension: str, order: str = "revenue") -> DataFrame:
    """Revenue and deal count per non-null value of ``dimension``, numbered.

    ``order='revenue'`` numbers by revenue descending then the value ascending;
    ``order='label'`` numbers by the value ascending (code point order).
    """
    grouped = (deals.where(F.col(dimension).isNotNull()).groupBy(dimension)
               .agg(F.coalesce(F.sum(REVENUE), F.lit(0)).cast("decimal(28,2)").alias("revenue"),
                    F.count(F.lit(1)).alias("deals")))
    if order == "label":
        return number_rows(grouped, F.col(dimension).asc())
    return number_rows(grouped, F.col("revenue").desc(), F.col(dimension).asc())


def revenue_by_product(deals: DataFrame) -> DataFrame:
    """Revenue per product over all stages, largest first."""
    return revenue_by(deals, "Product")


def revenue_by_quarter(deals: DataFrame) -> DataFrame:
    """Revenue per quarter label, in label order; labels of different years merge."""
    return revenue_by(deals, "Quarter", order="label")


def revenue_by_region(deals: DataFrame) -> DataFrame:
    """Revenue per region over all stages, largest first."""
    return revenue_by(deals, "Region")


def revenue_by_industry(deals: DataFrame) -> DataFrame:
    """Revenue per industry over all stages, largest first."""
    return revenue_by(deals, "Industry")


def license_distribution(deals: DataFrame) -> DataFrame:
    """Deals and share of deals per licence type, most deals first; shares sum to 1."""
    grouped = (deals.where(F.col("License_Type").isNotNull()).groupBy("License_Type")
               .agg(F.count(F.lit(1)).alias("deals"),
                    F.coalesce(F.sum(REVENUE), F.lit(0)).cast("decimal(28,2)").alias("revenue")))
    total = F.sum("deals").over(Window.partitionBy())
    with_share = grouped.withColumn("share", F.col("deals") / total)
    return number_rows(with_share, F.col("deals").desc(), F.col("License_Type").asc())


def revenue_by_customer_segment(deals: DataFrame) -> DataFrame:
    """Revenue per recorded Customer_Segment label, with deals that carry a value.

    ``Customer_Count`` counts deal rows with a non-null value (deals, despite the name).
    """
    grouped = (deals.where(F.col("Customer_Segment").isNotNull()).groupBy("Customer_Segment")
               .agg(F.round(F.coalesce(F.sum(REVENUE), F.lit(0)), 2).cast("decimal(28,2)").alias("Total_Revenue"),
                    F.count(REVENUE).alias("Customer_Count")))
    return number_rows(grouped, F.col("Total_Revenue").desc(), F.col("Customer_Segment").asc())


FILTER_DIMENSIONS = ("Fiscal_Year", "Region", "Product", "License_Type", "Campaign_Source",
                     "Marketing_Channel")


def filter_options(deals: DataFrame, dimensions: Sequence[str] = FILTER_DIMENSIONS) -> DataFrame:
    """Sorted distinct non-null values of each filter dimension, as text.

    Distinct values per dimension come from one aggregate over the unpivoted
    columns (partial aggregation keeps the shuffle to distinct values only);
    Fiscal_Year sorts numerically, text by code point.
    """
    present = [d for d in dimensions if d in deals.columns]
    stacked = deals.select(F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value"),
                 (F.col(d).cast("bigint") if d == "Fiscal_Year" else F.lit(None).cast("bigint")).alias("num"))
        for d in present])).alias("o")).select("o.*")
    distinct = stacked.where(F.col("value").isNotNull()).distinct()
    window = Window.partitionBy("dimension").orderBy(F.col("num").asc_nulls_last(), F.col("value").asc())
    return distinct.select("dimension", "value", F.row_number().over(window).cast("bigint").alias("position"))


def dashboard_breakdowns(deals: DataFrame) -> DataFrame:
    """The five dashboard breakdowns as one long table.

    Columns: breakdown ('product', 'quarter', 'region', 'industry', 'license'),
    label, revenue, deals and position, each as its own breakdown defines it.
    """
    parts = []
    for name, frame, dim in [("product", revenue_by_product(deals), "Product"),
                             ("quarter", revenue_by_quarter(deals), "Quarter"),
                             ("region", revenue_by_region(deals), "Region"),
                             ("industry", revenue_by_industry(deals), "Industry"),
                             ("license", license_distribution(deals), "License_Type")]:
        parts.append(frame.select(F.lit(name).alias("breakdown"), F.col(dim).alias("label"),
                                  F.col("revenue").cast("decimal(28,2)").alias("revenue"),
                                  "deals", "position"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

"""Sketch-based dashboard jobs for very large deal tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealscope.operators import approximate
from dealscope.plans.common import published_deals


def approx_customers_by_region(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Estimated distinct customers and exact deals per region."""
    return approximate.approx_customers_by_region(published_deals(spark, landing_dir))


def approx_deal_value_quantiles(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Approximate won deal value quantiles per product."""
    return approximate.approx_deal_value_quantiles(published_deals(spark, landing_dir))


def approx_top_customers(spark: SparkSession, landing_dir: str, n: int = 20) -> DataFrame:
    """The heaviest customers by revenue."""
    return approximate.approx_top_customers(published_deals(spark, landing_dir), n)

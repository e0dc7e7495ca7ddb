"""Sketch-based queries stay within their error bounds against exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from dealscope.operators import approximate
from dealscope.plans.common import published_deals


def test_distinct_customers_within_five_percent(spark, medium_dir):
    deals = published_deals(spark, medium_dir)
    exact = {r.Region: r.n for r in deals.where(F.col("Region").isNotNull()).groupBy("Region")
             .agg(F.count_distinct("Customer_Name").alias("n")).collect()}
    for r in approximate.approx_customers_by_region(deals).collect():
        assert abs(r.customers_est - exact[r.Region]) <= 0.05 * exact[r.Region]


def test_quantiles_within_rank_error(spark, medium_dir):
    deals = published_deals(spark, medium_dir)
    won = deals.where((F.col("Deal_Stage") == "Closed Won") & F.col("Product").isNotNull())
    values = {}
    for r in won.select("Product", F.col("Deal_Value_USD").cast("double").alias("v")).collect():
        values.setdefault(r.Product, []).append(r.v)
    for r in approximate.approx_deal_value_quantiles(deals).collect():
        ordered = sorted(values[r.Product])
        n = len(ordered)
        assert r.won_deals == n
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i for i, v in enumerate(ordered, 1) if v == est]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1

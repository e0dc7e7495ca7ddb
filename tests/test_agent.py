"""The analysis agent plans, runs and reports from the deals for every stored question."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from dealscope.operators import agent
from dealscope.plans.common import published_deals


def test_reports_per_question(spark, small_dir):
    deals = published_deals(spark, small_dir)
    t = datetime.datetime(2025, 1, 1)
    # Questions made up for the test.
    turns = spark.createDataFrame([
        (1, 1, 1, "user", "question", t, "Which channel has the best ROI?"),
        (2, 1, 2, "assistant", "plan", t, "{}"),
        (3, 2, 1, "user", "question", t, "Show churn risk by product and region and segment and usage"),
        (4, 3, 1, "user", "question", t, None),
    ], "turn_id bigint, session_id bigint, turn_no bigint, role string, kind string, created_at timestamp, text string")
    out = {r.turn_id: r for r in agent.agent_analysis(deals, turns).collect()}
    assert set(out) == {1, 3, 4}
    assert out[1].plan == ["channel_roi"] and out[1].sufficient
    assert out[3].plan == ["product_revenue", "region_revenue", "high_risk_revenue", "segment_revenue", "low_usage"]
    assert "of the total" not in out[1].findings[0] and "of the total" in out[4].findings[0]
    assert out[4].plan == [agent.DEFAULT_STEP]
    top = (deals.where(F.col("Product").isNotNull()).groupBy("Product").agg(F.sum("Deal_Value_USD").alias("r"))
           .orderBy(F.col("r").desc(), "Product").first())
    assert out[4].metrics[0].label == f"Revenue by product: {top.Product}"
    assert all(len(r.findings) == len(r.plan) for r in out.values())

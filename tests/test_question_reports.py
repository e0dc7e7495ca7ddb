"""Reports per question against the single queries run on each question's own deals."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from dealscope.operators import churn, marketing, question_reports, questions, sales
from dealscope.plans import agent
from dealscope.plans.common import published_deals

# Each step as its own query: the rows in order, label column, figure column and kind of figure.
SINGLE = {
    "risk_overview": (lambda d: churn.risk_overview(d.where("Deal_Stage = 'Closed Won'")).where("Churn_Risk = 'High'"), "Churn_Risk", "revenue", "money"),
    "underperforming_regions": (questions.underperforming_regions, "Region", "gap", "money"),
    "revenue_by_region": (sales.revenue_by_region, "Region", "revenue", "money"),
    "revenue_by_product": (sales.revenue_by_product, "Product", "revenue", "money"),
    "revenue_by_customer_segment": (sales.revenue_by_customer_segment, "Customer_Segment", "Total_Revenue", "money"),
    "channel_roi": (marketing.channel_roi, "Marketing_Channel", "ROI_Pct", "percent"),
    "channel_performance": (marketing.channel_performance, "Marketing_Channel", "Leads", "count"),
    "marketing_funnel": (lambda d: marketing.marketing_funnel(d).where("Stage = 'Conversions'"), "Stage", "Count", "count"),
    "license_trend": (lambda d: questions.license_trend(d).orderBy(F.desc("Fiscal_Year"), F.desc("Quarter")).limit(1), "Quarter", "subscription_revenue", "money"),
    "license_distribution": (sales.license_distribution, "License_Type", "deals", "count"),
    "low_usage_watchlist": (questions.low_usage_watchlist, "Customer_Name", "Deal_Value_USD", "money"),
    "top_customers": (questions.top_customers, "Customer_Name", "revenue", "money"),
    "sales_kpis": (lambda d: sales.sales_kpis(d).withColumn("name", F.lit("total_revenue")), "name", "total_revenue", "money"),
}
EVERY_STEP = "churn average region product segment roi lead funnel perpetual licence usage customer"


def test_deals_are_read_once(spark, small_dir):
    """The sums per product are kept, so the rest of the plan reads no deals."""
    plan = agent.agent_analysis_report(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "chat_turns.parquet" in plan and "/deals]" not in plan


def test_no_deals(spark, small_dir):
    deals = published_deals(spark, small_dir).limit(0)
    turns = spark.createDataFrame([(1, 1, "question", "Revenue?")], "turn_id long, session_id long, kind string, text string")
    assert [r.steps for r in question_reports.agent_analysis_report(deals, turns).collect()] == [["sales_kpis"]]


def test_selections_add_no_rows_to_the_shuffle(spark, small_dir):
    """Sums are shuffled before they are repeated for each selection of products that the questions make."""
    for query in (agent.agent_analysis_report, agent.audit_report_metrics):
        plan = query(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
        assert not [line for line in plan.splitlines() if "Exchange hashpartitioning(products" in line and "Customer_Name" in line]

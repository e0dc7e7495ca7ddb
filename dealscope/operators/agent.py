"""The analysis agent re-aimed as a Spark job over stored questions.

Each user question is routed by keywords to the analysis steps it
asks for (the agent's plan). Each step is one query over the deals, run once for all
questions; its top rows are a small table, joined to the questions that
planned it. The evaluator's judgement becomes "every step returned rows",
and the report's metrics, findings and recommendations are built from the
step results, so every number in a report comes from the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealscope.functions.formatting import format_compact_currency
from dealscope.operators import marketing, sales

TOP_ROWS = 10

# Analysis steps: id, keywords that plan it (lower case), title, and the
# recommendation template ('{label}' is the step's leading row).
STEPS = [
    ("top_customers", ("customer", "account", "client"), "Revenue by customer",
     "Protect the relationship with {label}, the largest account"),
    ("product_revenue", ("product",), "Revenue by product",
     "Prioritize pipeline coverage for {label}, the leading product"),
    ("region_revenue", ("region", "emea", "apac", "latam", "america"), "Revenue by region",
     "Review coverage in regions trailing {label}"),
    ("channel_roi", ("channel", "roi", "return"), "ROI by marketing channel",
     "Shift campaign spend toward {label}, the best-returning channel"),
    ("campaign_roi", ("campaign",), "ROI by campaign source",
     "Investigate spend on campaigns trailing {label}"),
    ("high_risk_revenue", ("churn", "risk", "renewal"), "High-risk won revenue by product",
     "Schedule renewal outreach for high-risk {label} accounts"),
    ("segment_revenue", ("segment",), "Revenue by customer segment",
     "Invest in the {label} segment, which leads revenue"),
    ("license_mix", ("licen", "subscription", "perpetual"), "Deals by licence type",
     "Consider migration offers for {label} customers"),
    ("funnel", ("funnel", "conversion", "lead", "impression"), "Marketing funnel",
     "Investigate drop-off after the {label} stage"),
    ("low_usage", ("usage", "adoption", "engagement"), "Won revenue under 100 usage hours by product",
     "Offer re-onboarding to low-usage {label} accounts"),
]
DEFAULT_STEP = "product_revenue"


def _top(df: DataFrame, step: str, label: Column, value: Column, is_money: bool = True,
         additive: bool = True) -> DataFrame:
    """The step's top rows as (step, label, value, share, position, is_money); grouped rows only.

    share is the part of the sum over all rows, null unless the values are ``additive``.
    """
    rows = df.select(label.cast("string").alias("label"), value.cast("double").alias("value"))
    order = [F.col("value").desc_nulls_last(), F.col("label")]
    # Only the few top rows are numbered by a window.
    top = rows.where(F.col("label").isNotNull()).orderBy(*order).limit(TOP_ROWS) \
        .withColumn("position", F.row_number().over(Window.orderBy(*order)))
    if additive:
        top = top.crossJoin(F.broadcast(rows.agg(F.sum(F.abs("value")).alias("total"))))
    share = F.try_divide("value", "total") if additive else F.lit(None).cast("double")
    return top.select(
        F.lit(step).alias("step"), "label", "value", share.alias("share"), F.col("position").cast("bigint"),
        F.lit(is_money).alias("is_money"))


def step_results(deals: DataFrame) -> DataFrame:
    """Every step's top rows over the deals; each step is a grouped query, so the result is small."""
    won = deals.where(F.col("Deal_Stage") == "Closed Won")
    rev = F.sum("Deal_Value_USD")
    parts = [
        _top(deals.where(F.col("Customer_Name").isNotNull()).groupBy("Customer_Name").agg(rev.alias("v")),
             "top_customers", F.col("Customer_Name"), F.col("v")),
        _top(sales.revenue_by_product(deals), "product_revenue", F.col("Product"), F.col("revenue")),
        _top(sales.revenue_by_region(deals), "region_revenue", F.col("Region"), F.col("revenue")),
        _top(marketing.channel_roi(deals), "channel_roi", F.col("Marketing_Channel"), F.col("ROI_Pct"), False, False),
        _top(marketing.campaign_roi(deals), "campaign_roi", F.col("Campaign_Source"), F.col("ROI_Pct"), False, False),
        _top(won.where(F.col("Churn_Risk") == "High").groupBy("Product").agg(rev.alias("v")),
             "high_risk_revenue", F.col("Product"), F.col("v")),
        _top(sales.revenue_by_customer_segment(deals), "segment_revenue", F.col("Customer_Segment"),
             F.col("Total_Revenue")),
        _top(sales.license_distribution(deals), "license_mix", F.col("License_Type"), F.col("deals"), False),
        _top(marketing.marketing_funnel(deals), "funnel", F.col("Stage"), F.col("Count"), False, False),
        _top(won.where(F.col("Usage_Hours_Per_Month") < 100).groupBy("Product").agg(rev.alias("v")),
             "low_usage", F.col("Product"), F.col("v")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def plan_questions(turns: DataFrame) -> DataFrame:
    """Each stored user question with its planned steps, in step order."""
    questions = turns.where((F.col("role") == "user") & (F.col("kind") == "question"))
    text = F.lower(F.coalesce(F.col("text"), F.lit("")))
    matches = [F.when(F.greatest(*[text.contains(k) for k in keywords], F.lit(False)), F.lit(step))
               for step, keywords, _, _ in STEPS]
    planned = F.filter(F.array(*matches), lambda s: s.isNotNull())
    plan = F.when(F.size(planned) > 0, planned).otherwise(F.array(F.lit(DEFAULT_STEP)))
    return questions.select("turn_id", "session_id", F.col("text").alias("question"), plan.alias("plan"))


def _step_catalog(spark) -> DataFrame:
    rows = [(i, step, title, rec) for i, (step, _, title, rec) in enumerate(STEPS)]
    return spark.createDataFrame(rows, "step_order int, step string, title string, recommendation string")


def agent_analysis(deals: DataFrame, turns: DataFrame) -> DataFrame:
    """Per stored question: plan, sufficiency, metrics, findings and recommendations from the deals.

    The step results and the step catalog are bounded (ten steps, ten rows
    each) and are broadcast to the questions.
    """
    spark = deals.sparkSession
    results = step_results(deals)
    catalog = _step_catalog(spark)
    leaders = (results.where(F.col("position") == 1).join(F.broadcast(catalog), "step")
               .select("step", "step_order", "title", "label", "value", "share", "is_money", "recommendation"))
    counts = results.groupBy("step").agg(F.count(F.lit(1)).alias("rows"))
    steps = (plan_questions(turns).select("turn_id", "session_id", "question", "plan",
                                          F.posexplode("plan").alias("k", "step")))
    shown = F.when(F.col("is_money"), format_compact_currency(F.col("value").cast("decimal(28,2)"))) \
        .otherwise(F.format_number(F.col("value"), 2))
    share = F.format_number(F.col("share") * 100, 1)
    enriched = (steps.join(F.broadcast(counts), "step", "left").join(F.broadcast(leaders), "step", "left")
                .select("turn_id", "session_id", "question", "plan", "k",
                        F.coalesce(F.col("rows"), F.lit(0)).alias("rows"),
                        F.struct(F.concat_ws(": ", "title", "label").alias("label"), shown.alias("value")).alias("metric"),
                        F.when(F.col("label").isNotNull(),
                               F.concat(F.col("label"), F.lit(" leads "), F.lower(F.col("title")), F.lit(" with "),
                                        shown, F.coalesce(F.concat(F.lit(" ("), share, F.lit("% of the total)")), F.lit("")))).alias("finding"),
                        F.when(F.col("label").isNotNull(),
                               F.replace(F.col("recommendation"), F.lit("{label}"), F.col("label"))).alias("rec")))
    ordered = F.array_sort(F.collect_list(F.struct("k", "metric", "finding", "rec")))
    grouped = enriched.groupBy("turn_id", "session_id", "question", "plan").agg(
        ordered.alias("_s"), F.min("rows").alias("_min_rows"))
    return grouped.select(
        "turn_id", "session_id", "question", "plan",
        (F.col("_min_rows") > 0).alias("sufficient"),
        F.filter(F.transform("_s", lambda s: s["metric"]), lambda m: m["value"].isNotNull()).alias("metrics"),
        F.filter(F.transform("_s", lambda s: s["finding"]), lambda x: x.isNotNull()).alias("findings"),
        F.filter(F.transform("_s", lambda s: s["rec"]), lambda x: x.isNotNull()).alias("recommendations"),
    )

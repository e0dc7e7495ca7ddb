"""A report for each stored business question, computed from the deals that the question is about.

A question's words name the analysis steps, and the products it mentions narrow
the deals. The deals are read once: one aggregate with grouping sets keeps partial
sums per product for every step. They are combined for each distinct selection of
products, so more questions don't mean more scans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealscope.functions.formatting import format_compact_currency
from dealscope.functions.numeric import ratio, round_even
from dealscope.operators.joins import broadcast_if_small
from dealscope.session import checkpoint_root

# Steps in report order: the query, the words that ask for it, what its figure is,
# and the advice that follows ('{}' is the label of its first row).
STEPS = [
    ("risk_overview", ("churn", "risk"), "Won revenue at {} churn risk", "Call the accounts at {} risk before their renewals"),
    ("underperforming_regions", ("average", "underperform"), "Revenue missing to the regional mean in {}", "Find out what holds back sales in {}"),
    ("revenue_by_region", ("region",), "Revenue of the leading region, {}", "Use what works in {} in other regions"),
    ("revenue_by_product", ("product",), "Revenue of the leading product, {}", "Keep the pipeline for {} filled"),
    ("revenue_by_customer_segment", ("segment",), "Revenue of the leading segment, {}", "Invest in the {} segment"),
    ("channel_roi", ("roi",), "Percent return on campaign spend through {}", "Shift campaign spend towards {}"),
    ("channel_performance", ("lead",), "Leads through {}", "Check how well leads from {} are followed up"),
    ("marketing_funnel", ("funnel",), "{} at the end of the funnel", "Look for the stage that loses most on the way to {}"),
    ("license_trend", ("subscription", "perpetual"), "Subscription revenue in the latest quarter, {}", "Compare {} with the quarters before"),
    ("license_distribution", ("licen",), "Deals with the most frequent licence, {}", "Offer {} customers an upgrade"),
    ("low_usage_watchlist", ("usage",), "Largest deal with little usage, {}", "Offer {} a training before the renewal"),
    ("top_customers", ("customer",), "Revenue of the largest customer, {}", "Look after {} personally"),
]
TOTAL = ("sales_kpis", "Revenue in total", "Ask about a product, region or customer for more detail")

_LABELS = ["Region", "Customer_Segment", "Marketing_Channel", "License_Type", "Customer_Name"]
_SETS = [*([label] for label in _LABELS), ["Fiscal_Year", "Quarter"], []]
_KEYS = ["Product", *_LABELS, "Fiscal_Year", "Quarter"]


def _partial_sums(deals: DataFrame) -> DataFrame:
    """Sums per product and each of _SETS; ``set`` is the position in it."""
    value, conversion, won = F.col("Deal_Value_USD"), F.col("Deal_Status") == "Closed Won", F.col("Deal_Stage") == "Closed Won"
    listed = F.col("License_Type").isin("Subscription", "Perpetual")
    watched = F.struct(value, (-F.col("row_seq")).alias("order"), F.col("Customer_Name").alias("label"))
    # Grouping keys are null outside their set, so what is measured is computed first.
    rows = deals.select(*_KEYS, value.alias("v"), F.when(conversion, value).alias("v_won"), F.when(won & (F.col("Churn_Risk") == "High"), value).alias("v_risk"),
                        F.when(F.col("License_Type") == "Subscription", value).alias("v_subscription"), F.coalesce(listed, F.lit(False)).cast("int").alias("n_listed"),
                        F.coalesce(conversion, F.lit(False)).cast("int").alias("n_won"), "Campaign_Cost", "Leads_Generated",
                        F.when(won & (F.col("Usage_Hours_Per_Month") < 100), watched).alias("watched"))
    sums = {c: F.sum(c) for c in ("v", "v_won", "v_risk", "v_subscription", "n_listed", "n_won", "Campaign_Cost", "Leads_Generated")} | {"n": F.count("*"), "watched": F.max("watched")}
    found = rows.groupingSets([["Product", *some] for some in _SETS], *_KEYS).agg(F.grouping_id().alias("set"), *[f.alias(c) for c, f in sums.items()])
    # A bit of the grouping id is set for each key that the row is not grouped by.
    ids = {sum(1 << n for n, key in enumerate(reversed(_KEYS)) if key not in ("Product", *some)): k for k, some in enumerate(_SETS)}
    place = F.lit(None).cast("int")
    for bits, k in ids.items():
        place = F.when(F.col("set") == bits, F.lit(k)).otherwise(place)
    return found.withColumn("set", place)


def _first(k: int, label: str, *order: Column, value: Column) -> Column:
    """(label, value) of the first row by ``order``, ties by label, among those grouped by _SETS[k]."""
    row = F.struct(F.col(label).cast("string").alias("label"), value.alias("value"))
    here = (F.col("set") == k) & F.col(label).isNotNull()
    return F.min_by(row, F.when(here, F.struct(*[c.alias(f"o{n}") for n, c in enumerate([*order, F.col(label)])])))


def _down(value: Column) -> list[Column]:
    """Order by ``value`` descending, nulls last."""
    return [value.isNull(), -value]


def step_figures(sums: DataFrame) -> DataFrame:
    """One row per selection of products with the first row (label, value) of every step, value as text.

    ``sums`` has the columns of _partial_sums and ``products``, the selection.
    """
    measures = ["v", "v_won", "v_risk", "v_subscription", "n_listed", "n_won", "Campaign_Cost", "Leads_Generated", "n"]
    rows = sums.groupBy("products", "set", *_LABELS, "Fiscal_Year", "Quarter").agg(*[F.sum(c).alias(c) for c in measures], F.max("watched").alias("watched"))
    products = sums.where(F.col("set") == len(_SETS) - 1).where(F.col("Product").isNotNull()) \
        .groupBy("products").agg(F.min_by(F.struct(F.col("Product").alias("label"), F.coalesce("v", F.lit(0)).alias("value")), F.struct(-F.coalesce("v", F.lit(0)), "Product")).alias("product"))
    total = F.coalesce("v", F.lit(0)).cast("decimal(28,2)")
    roi = round_even(ratio((F.coalesce("v_won", F.lit(0)) - F.coalesce("Campaign_Cost", F.lit(0))) * 100, F.coalesce("Campaign_Cost", F.lit(0))), 1)
    leads, regional, all_rows = F.coalesce("Leads_Generated", F.lit(0)), (F.col("set") == 0) & F.col("Region").isNotNull(), F.col("set") == len(_SETS) - 1
    quarter = (F.col("set") == 5) & F.col("Fiscal_Year").isNotNull() & F.col("Quarter").isNotNull() & (F.col("n_listed") > 0)
    found = rows.groupBy("products").agg(
        F.max(F.when(all_rows, F.coalesce("v_risk", F.lit(0)))).alias("risk"), F.max(F.when(all_rows, total)).alias("total"),
        F.max(F.when(all_rows, F.col("n_won"))).alias("conversions"), F.max(F.when(all_rows, F.col("watched"))).alias("watched"),
        F.sum(F.when(regional, total)).alias("regions_sum"), F.count_if(regional).alias("regions"),
        _first(0, "Region", total, value=total).alias("last_region"), _first(0, "Region", -total, value=total).alias("region"),
        _first(1, "Customer_Segment", -total, value=total).alias("segment"), _first(2, "Marketing_Channel", *_down(roi), value=roi).alias("roi"),
        _first(2, "Marketing_Channel", -leads, value=leads).alias("leads"), _first(3, "License_Type", -F.col("n"), value=F.col("n")).alias("license"),
        _first(4, "Customer_Name", *_down(F.col("v")), value=F.col("v")).alias("customer"),
        F.max_by(F.struct(F.col("Quarter").alias("label"), F.col("v_subscription").alias("value")), F.when(quarter, F.struct("Fiscal_Year", "Quarter"))).alias("quarter"))
    mean = F.col("regions_sum").cast("double") / F.col("regions")
    gap = mean - F.col("last_region.value").cast("double")

    def figure(label: Column, text: Column, there: Column) -> Column:
        return F.when(there, F.struct(label.cast("string").alias("label"), text.alias("value")))

    def money(row: str) -> Column:
        return figure(F.col(f"{row}.label"), format_compact_currency(F.col(f"{row}.value")), F.col(row).isNotNull())

    def count(row: str) -> Column:
        return figure(F.col(f"{row}.label"), F.col(f"{row}.value").cast("string"), F.col(row).isNotNull())

    always = F.lit(True)
    return found.join(products, "products", "left").select(
        "products",
        figure(F.lit("High"), format_compact_currency(F.coalesce("risk", F.lit(0)).cast("decimal(28,2)")), always).alias("risk_overview"),
        figure(F.col("last_region.label"), format_compact_currency(gap), gap > 0).alias("underperforming_regions"),
        money("region").alias("revenue_by_region"), money("product").alias("revenue_by_product"), money("segment").alias("revenue_by_customer_segment"),
        figure(F.col("roi.label"), F.col("roi.value").cast("decimal(28,1)").cast("string"), F.col("roi").isNotNull()).alias("channel_roi"),
        count("leads").alias("channel_performance"), figure(F.lit("Conversions"), F.coalesce("conversions", F.lit(0)).cast("string"), always).alias("marketing_funnel"),
        money("quarter").alias("license_trend"), count("license").alias("license_distribution"),
        figure(F.col("watched.label"), format_compact_currency(F.col("watched.Deal_Value_USD")), F.col("watched").isNotNull()).alias("low_usage_watchlist"),
        money("customer").alias("top_customers"), figure(F.lit("total_revenue"), format_compact_currency(F.coalesce("total", F.lit(0)).cast("decimal(28,2)")), always).alias("sales_kpis"))


def agent_analysis_report(deals: DataFrame, turns: DataFrame) -> DataFrame:
    """Steps, metrics, findings and recommendations for each stored question.

    A step without rows among the question's deals gives no metric. Questions that
    name no step get the total revenue; null text is such a question.
    """
    checkpoint_root(deals.sparkSession)
    sums = _partial_sums(deals).checkpoint()
    known = sums.where(F.col("set") == len(_SETS) - 1).agg(F.collect_set("Product").alias("known"))  # one row: the product names
    text = F.lower(F.coalesce("question", F.lit("")))
    asked = [F.when(F.greatest(*[text.contains(w) for w in words], F.lit(False)), F.lit(step)) for step, words, *_ in STEPS]
    named = F.array_compact(F.array(*asked))
    questions = turns.where(F.col("kind") == "question").select("turn_id", "session_id", F.col("text").alias("question")).crossJoin(F.broadcast(known)) \
        .select("turn_id", "session_id", "question", F.array_sort(F.filter("known", lambda p: F.contains(text, F.lower(p)))).alias("products"),
                F.when(F.size(named) > 0, named).otherwise(F.array(F.lit(TOTAL[0]))).alias("steps"))
    selections = questions.select("products").distinct()
    # Each selection is joined with the sums of its own products, the empty one with all, also those without a product.
    every = F.array_append("known", F.lit(None).cast("string"))
    chosen = broadcast_if_small(selections.crossJoin(F.broadcast(known))
                                .select("products", F.explode(F.when(F.size("products") == 0, every).otherwise(F.col("products"))).alias("chosen")))
    # Sums of the same customer, region and so on are brought together first, so selections add no rows to the shuffle.
    figures = step_figures(sums.repartition(*_KEYS[1:]).join(chosen, F.col("Product").eqNullSafe(F.col("chosen"))))
    rows = questions.join(broadcast_if_small(figures), "products", "left")

    def told(step: str, sentence: str, advice: str) -> Column:
        label = F.coalesce(F.col(f"{step}.label"), F.lit("no name"))
        filled = [F.replace(F.lit(x), F.lit("{}"), label) for x in (sentence, advice)]
        return F.when(F.array_contains("steps", step) & F.col(step).isNotNull(), F.struct(
            F.col(step).alias("metric"), F.concat_ws(": ", filled[0], F.coalesce(F.col(f"{step}.value"), F.lit("no figure"))).alias("finding"), filled[1].alias("advice")))

    report = F.array_compact(F.array(*[told(step, *words) for step, _, *words in STEPS], told(*TOTAL)))
    return rows.select("turn_id", "session_id", "question", "steps", report.alias("report")) \
        .select("turn_id", "session_id", "question", "steps", F.col("report.metric").alias("metrics"), F.col("report.finding").alias("findings"), F.col("report.advice").alias("recommendations"))

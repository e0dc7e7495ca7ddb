"""Marketing analytics: funnel, spend efficiency and engagement per campaign.

A conversion is a deal whose Deal_Status is exactly 'Closed Won' (the
marketing status, not the sales stage). Sums ignore nulls.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealscope.functions.numeric import exact_mean, guarded_ratio, month_start, ratio, round_even
from dealscope.operators.sales import filter_in_lists, number_rows



def _won() -> Column:
    """A marketing conversion: Deal_Status exactly 'Closed Won'."""
    return F.col("Deal_Status") == "Closed Won"

MARKETING_COLUMNS = ("Campaign_Source", "Marketing_Channel", "Leads_Generated", "Campaign_Cost")


def filter_campaigns(deals: DataFrame, sources: Sequence[str] | None = None,
                     channels: Sequence[str] | None = None,
                     fiscal_years: Sequence[int] | None = None) -> DataFrame:
    """Restrict deals by campaign source, channel and fiscal year lists (exact match)."""
    missing = [c for c in MARKETING_COLUMNS if c not in deals.columns]
    if missing:
        raise ValueError(f"Marketing columns missing from the deals: {', '.join(missing)}")
    return filter_in_lists(deals, {"Campaign_Source": sources, "Marketing_Channel": channels,
                                   "Fiscal_Year": fiscal_years})


def _sum0(col: str, dtype: str):
    return F.coalesce(F.sum(col), F.lit(0)).cast(dtype)


def marketing_kpis(deals: DataFrame) -> DataFrame:
    """Leads, conversions, cost, won revenue, cost per lead and ROI, in one aggregate.

    cost_per_lead and roi_pct are 0 unless their denominator is positive.
    """
    totals = deals.agg(
        _sum0("Leads_Generated", "bigint").alias("leads"),
        F.count_if(_won()).alias("conversions"),
        _sum0("Campaign_Cost", "decimal(28,2)").alias("cost"),
        F.coalesce(F.sum(F.when(_won(), F.col("Deal_Value_USD"))), F.lit(0)).cast("decimal(28,2)").alias("won_revenue"),
    )
    return totals.select(
        "leads", "conversions", "cost", "won_revenue",
        guarded_ratio(F.col("cost"), F.col("leads")).alias("cost_per_lead"),
        guarded_ratio((F.col("won_revenue") - F.col("cost")) * 100, F.col("cost")).alias("roi_pct"),
    )


FUNNEL_STAGES = ("Impressions", "Clicks", "Leads", "Conversions")


def marketing_funnel(deals: DataFrame) -> DataFrame:
    """Impressions, clicks, leads and conversions, each as a percent of impressions.

    One aggregate, then the four totals are turned into rows; Pct_Initial is
    null when there are no impressions.
    """
    totals = deals.agg(
        _sum0("Impressions", "bigint").alias("Impressions"),
        _sum0("Clicks", "bigint").alias("Clicks"),
        _sum0("Leads_Generated", "bigint").alias("Leads"),
        F.count_if(_won()).alias("Conversions"),
    )
    stages = F.array(*[F.struct(F.lit(i + 1).cast("bigint").alias("position"), F.lit(s).alias("Stage"),
                                F.col(s).alias("Count")) for i, s in enumerate(FUNNEL_STAGES)])
    rows = totals.select(F.col("Impressions").alias("_first"), F.inline(stages))
    return rows.select("position", "Stage", "Count",
                       (ratio(F.col("Count"), F.col("_first")) * 100).alias("Pct_Initial"))


def channel_performance(deals: DataFrame) -> DataFrame:
    """Leads, cost and cost per lead (whole number, half to even) per channel, most leads first.

    Cost_Per_Lead is null for a channel without leads.
    """
    grouped = (deals.where(F.col("Marketing_Channel").isNotNull()).groupBy("Marketing_Channel")
               .agg(_sum0("Leads_Generated", "bigint").alias("Leads"),
                    _sum0("Campaign_Cost", "decimal(28,2)").alias("Cost")))
    with_cpl = grouped.withColumn("Cost_Per_Lead", round_even(ratio(F.col("Cost"), F.col("Leads")), 0))
    return number_rows(with_cpl, F.col("Leads").desc(), F.col("Marketing_Channel").asc())


def roi_by(deals: DataFrame, dimension: str, best_first: bool) -> DataFrame:
    """Won revenue, all cost and ROI percent (one place, half to even) per ``dimension``.

    ROI_Pct is null when the cost is 0 and such rows sort last.
    """
    grouped = (deals.where(F.col(dimension).isNotNull()).groupBy(dimension)
               .agg(F.coalesce(F.sum(F.when(_won(), F.col("Deal_Value_USD"))), F.lit(0))
                    .cast("decimal(28,2)").alias("Revenue"),
                    _sum0("Campaign_Cost", "decimal(28,2)").alias("Cost")))
    roi = round_even(ratio((F.col("Revenue") - F.col("Cost")) * 100, F.col("Cost")), 1)
    with_roi = grouped.withColumn("ROI_Pct", roi)
    key = F.col("ROI_Pct").desc_nulls_last() if best_first else F.col("ROI_Pct").asc_nulls_last()
    return number_rows(with_roi, key, F.col(dimension).asc())


def campaign_roi(deals: DataFrame) -> DataFrame:
    """Return on spend per campaign source, worst first."""
    return roi_by(deals, "Campaign_Source", best_first=False)


def channel_roi(deals: DataFrame) -> DataFrame:
    """Return on spend per marketing channel, best first."""
    return roi_by(deals, "Marketing_Channel", best_first=True)


def web_traffic_trend(deals: DataFrame) -> DataFrame:
    """Web visits per booking month, oldest first; undated rows and empty months are absent."""
    return (deals.where(F.col("Booking_Date").isNotNull())
            .groupBy(month_start("Booking_Date").alias("Month"))
            .agg(_sum0("Web_Visits", "bigint").alias("Web_Visits"))
            .orderBy("Month"))


def email_engagement(deals: DataFrame) -> DataFrame:
    """Unweighted mean open and click rates (2 places) and total leads per campaign source."""
    grouped = (deals.where(F.col("Campaign_Source").isNotNull()).groupBy("Campaign_Source")
               .agg(round_even(exact_mean("Email_Open_Rate"), 2).alias("Avg_Open_Rate"),
                    round_even(exact_mean("Email_Click_Rate"), 2).alias("Avg_Click_Rate"),
                    _sum0("Leads_Generated", "bigint").alias("Total_Leads")))
    return number_rows(grouped, F.col("Avg_Open_Rate").desc_nulls_last(), F.col("Campaign_Source").asc())


def marketing_report(deals: DataFrame) -> DataFrame:
    """The marketing page's figures as one long (section, label, value) table.

    Sections: 'kpi', 'funnel', 'channel_cost_per_lead', 'campaign_roi',
    'web_visits' (months as yyyy-MM) and 'email_open_rate'.
    """
    kpis = marketing_kpis(deals).select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("label"), F.col(c).cast("double").alias("value"))
        for c in ("leads", "conversions", "cost", "won_revenue", "cost_per_lead", "roi_pct")])))
    parts = [
        kpis.select(F.lit("kpi").alias("section"), "label", "value"),
        marketing_funnel(deals).select(F.lit("funnel").alias("section"), F.col("Stage").alias("label"),
                                       F.col("Count").cast("double").alias("value")),
        channel_performance(deals).select(F.lit("channel_cost_per_lead").alias("section"),
                                          F.col("Marketing_Channel").alias("label"),
                                          F.col("Cost_Per_Lead").alias("value")),
        campaign_roi(deals).select(F.lit("campaign_roi").alias("section"), F.col("Campaign_Source").alias("label"),
                                   F.col("ROI_Pct").alias("value")),
        web_traffic_trend(deals).select(F.lit("web_visits").alias("section"),
                                        F.date_format("Month", "yyyy-MM").alias("label"),
                                        F.col("Web_Visits").cast("double").alias("value")),
        email_engagement(deals).select(F.lit("email_open_rate").alias("section"),
                                       F.col("Campaign_Source").alias("label"),
                                       F.col("Avg_Open_Rate").alias("value")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

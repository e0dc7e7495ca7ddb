"""Marketing analytics jobs over the published deals of a landing folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from dealscope.operators import display, marketing
from dealscope.plans.common import published_deals, write_tables


def _campaign_deals(spark: SparkSession, landing_dir: str, sources, channels, years) -> DataFrame:
    return marketing.filter_campaigns(published_deals(spark, landing_dir), sources, channels, years)


def _selected_deals(spark: SparkSession, landing_dir: str, sources, channels, years) -> DataFrame:
    """The deals of a report's selection; an empty one is an error."""
    rows = _campaign_deals(spark, landing_dir, sources, channels, years)
    if rows.isEmpty():
        raise ValueError("No deals match the chosen campaign filters")
    return rows


def marketing_kpis(spark: SparkSession, landing_dir: str, sources: Sequence[str] | None = None,
                   channels: Sequence[str] | None = None, fiscal_years: Sequence[int] | None = None) -> DataFrame:
    """Headline marketing figures for the chosen campaign filters."""
    return marketing.marketing_kpis(_campaign_deals(spark, landing_dir, sources, channels, fiscal_years))


def marketing_funnel(spark: SparkSession, landing_dir: str, sources: Sequence[str] | None = None,
                     channels: Sequence[str] | None = None, fiscal_years: Sequence[int] | None = None) -> DataFrame:
    """The four-stage funnel for the chosen campaign filters."""
    return marketing.marketing_funnel(_campaign_deals(spark, landing_dir, sources, channels, fiscal_years))


def channel_performance(spark: SparkSession, landing_dir: str, sources: Sequence[str] | None = None,
                        channels: Sequence[str] | None = None,
                        fiscal_years: Sequence[int] | None = None) -> DataFrame:
    """Leads, cost and cost per lead per channel."""
    return marketing.channel_performance(_campaign_deals(spark, landing_dir, sources, channels, fiscal_years))


def campaign_roi(spark: SparkSession, landing_dir: str, sources: Sequence[str] | None = None,
                 channels: Sequence[str] | None = None, fiscal_years: Sequence[int] | None = None) -> DataFrame:
    """Return on spend per campaign source, worst first."""
    return marketing.campaign_roi(_campaign_deals(spark, landing_dir, sources, channels, fiscal_years))


def channel_roi(spark: SparkSession, landing_dir: str, sources: Sequence[str] | None = None,
                channels: Sequence[str] | None = None, fiscal_years: Sequence[int] | None = None) -> DataFrame:
    """Return on spend per channel, best first."""
    return marketing.channel_roi(_campaign_deals(spark, landing_dir, sources, channels, fiscal_years))


def web_traffic_trend(spark: SparkSession, landing_dir: str, sources: Sequence[str] | None = None,
                      channels: Sequence[str] | None = None,
                      fiscal_years: Sequence[int] | None = None) -> DataFrame:
    """Web visits per booking month."""
    return marketing.web_traffic_trend(_campaign_deals(spark, landing_dir, sources, channels, fiscal_years))


def email_engagement(spark: SparkSession, landing_dir: str, sources: Sequence[str] | None = None,
                     channels: Sequence[str] | None = None,
                     fiscal_years: Sequence[int] | None = None) -> DataFrame:
    """Mean email rates and leads per campaign source."""
    return marketing.email_engagement(_campaign_deals(spark, landing_dir, sources, channels, fiscal_years))


def marketing_report(spark: SparkSession, landing_dir: str, sources: Sequence[str] | None = None,
                     channels: Sequence[str] | None = None,
                     fiscal_years: Sequence[int] | None = None) -> DataFrame:
    """The whole marketing page as one long table; an empty selection is an error."""
    return marketing.marketing_report(_selected_deals(spark, landing_dir, sources, channels, fiscal_years))


def run_marketing_report(spark: SparkSession, landing_dir: str, output_dir: str, sources: Sequence[str] | None = None,
                         channels: Sequence[str] | None = None,
                         fiscal_years: Sequence[int] | None = None) -> dict[str, str]:
    """Write the marketing page's six result tables; returns the paths. An empty selection is an error."""
    rows = _selected_deals(spark, landing_dir, sources, channels, fiscal_years)
    return write_tables({
        "marketing_kpis": marketing.marketing_kpis(rows),
        "marketing_funnel": marketing.marketing_funnel(rows),
        "channel_performance": marketing.channel_performance(rows),
        "campaign_roi": marketing.campaign_roi(rows),
        "web_traffic_trend": marketing.web_traffic_trend(rows),
        "email_engagement": marketing.email_engagement(rows),
    }, output_dir)


def display_campaign_roi(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The campaign ROI table as display text."""
    return display.display_result(campaign_roi(spark, landing_dir))

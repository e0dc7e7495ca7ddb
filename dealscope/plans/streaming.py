"""Streaming jobs: consume the landed deal rows as a stream, then read its tables.

Each job starts a fresh stream under the session's checkpoint folder, runs it
until everything that has landed is consumed, and returns the table the
stream keeps. A long-running deployment would call
:func:`dealscope.streaming.deals.start_deal_stream` with a fixed state folder
and a processing-time trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealscope.streaming import deals as stream


def stream_ingest_deals(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The published deals table as the ingest stream keeps it."""
    return stream.published(spark, stream.run_to_end(spark, landing_dir))


def stream_revenue_by_month(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Revenue and deals per booking month, revised by late rows and re-uploads."""
    return stream.revenue_by_month(spark, stream.run_to_end(spark, landing_dir))


def stream_marketing_funnel(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Funnel totals with superseded deal values retracted."""
    return stream.funnel(spark, stream.run_to_end(spark, landing_dir))


def stream_customer_features(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per-customer features with superseded deal values retracted."""
    return stream.customer_features(spark, stream.run_to_end(spark, landing_dir))

"""The analysis agent over the stored questions of a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealscope.operators import agent, question_reports, replies, report_audit
from dealscope.plans.common import published_deals
from dealscope.sources.landing import chat_turns


def agent_analysis(spark: SparkSession, landing_dir: str) -> DataFrame:
    """A planned, data-backed report for every stored user question."""
    return agent.agent_analysis(published_deals(spark, landing_dir), chat_turns(spark, landing_dir))


def agent_analysis_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """A report on the products that each stored question names, with the figures it asks for."""
    return question_reports.agent_analysis_report(published_deals(spark, landing_dir), chat_turns(spark, landing_dir))


def audit_report_metrics(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Whether the deals support each key figure of the stored reports."""
    return report_audit.audit_report_metrics(replies.agent_run_history(chat_turns(spark, landing_dir)), published_deals(spark, landing_dir))

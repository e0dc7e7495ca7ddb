"""Ingest jobs: from the landing folder to cleaned files and the published deals.

Each function takes a session and the landing folder and returns the job's
result table; ``run_ingest`` also writes every output of the ingest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.operators import cleaning, publish, uploads
from dealscope.plans.common import ingest_tables, published_deals, write_tables
from dealscope.session import tune_for_jobs
from dealscope.sources.landing import Landing


def _landing(spark: SparkSession, landing_dir: str) -> Landing:
    tune_for_jobs(spark)
    return Landing.load(spark, landing_dir)


def validate_upload_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Reader, acceptance and error text per uploaded file."""
    return uploads.validate_upload_files(_landing(spark, landing_dir).files)


def standardize_headers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every header cell of every sheet with its standardized column name."""
    return uploads.standardize_headers(_landing(spark, landing_dir).sheets)


def clean_uploads(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Typed, deduplicated, filled deal rows of every accepted file."""
    tables = ingest_tables(spark, landing_dir)
    return spark.read.parquet(tables.cleaned).select(*cleaning.DEALS_COLUMNS)


def cleaning_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The cleaning counts per accepted file."""
    tables = ingest_tables(spark, landing_dir)
    return cleaning.summarize(spark.read.parquet(tables.catalog), spark.read.parquet(tables.report),
                              spark.read.parquet(tables.cleaned))


def dedup_deals(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Which row survives the first-row-per-deal rule, for every landed row."""
    report = spark.read.parquet(ingest_tables(spark, landing_dir).report)
    return report.select("file_id", "row_seq", "Deal_ID", "kept", "kept_row_seq")


def dropped_duplicates(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The quarantine of rows removed as duplicates."""
    report = spark.read.parquet(ingest_tables(spark, landing_dir).report)
    return report.where(~F.col("kept")).select("file_id", "row_seq", "Deal_ID", "kept_row_seq", "same_values")


def parse_failures(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Kept rows whose money or booking date text did not parse."""
    return cleaning.failures_of(spark.read.parquet(ingest_tables(spark, landing_dir).cleaned))


def parse_money(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Exact amounts of every landed row's money text."""
    return cleaning.parsed_money(_landing(spark, landing_dir).rows)


def parse_booking_date(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Timestamps of every landed row's booking date text."""
    return cleaning.parsed_booking_dates(_landing(spark, landing_dir).rows)


def merge_deals(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The published deals table: files merged in upload order, latest upload winning."""
    return published_deals(spark, landing_dir)


def preview_rows(spark: SparkSession, landing_dir: str, n: int = 20) -> DataFrame:
    """The first n published deals in load order."""
    return publish.preview_rows(published_deals(spark, landing_dir), n)


def run_ingest(spark: SparkSession, landing_dir: str, output_dir: str) -> dict[str, str]:
    """Clean and publish a landing folder, writing every output as Parquet.

    Writes ``deals`` (the published table), ``cleaned`` (per-file rows),
    ``cleaning_summary``, ``cleaning_errors`` (rejected or failed files, which
    contribute no rows), ``rejected_rows`` (their landed rows), ``quarantine``
    (removed duplicates) and ``parse_failures`` under ``output_dir``; returns
    the written paths.
    """
    return write_tables({
        "deals": merge_deals(spark, landing_dir),
        "cleaned": clean_uploads(spark, landing_dir),
        "cleaning_summary": cleaning_summary(spark, landing_dir),
        "cleaning_errors": cleaning_errors(spark, landing_dir),
        "rejected_rows": rejected_upload_rows(spark, landing_dir),
        "quarantine": dropped_duplicates(spark, landing_dir),
        "parse_failures": parse_failures(spark, landing_dir),
    }, output_dir)


def rejected_upload_rows(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Landed rows of files whose type is unsupported, kept for review or another load."""
    land = _landing(spark, landing_dir)
    return cleaning.rejected_upload_rows(land.files, land.sheets, land.rows)


def cleaning_errors(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Files that contribute no rows, with the error text."""
    land = _landing(spark, landing_dir)
    return cleaning.cleaning_errors(land.files, land.sheets)

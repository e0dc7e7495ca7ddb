"""The landing tables of the upload service, read as Parquet.

``upload_files`` has one row per uploaded file, ``upload_sheets`` one row per
sheet with its header row, ``deal_rows`` one row per landed sheet row, and
``chat_turns`` the stored questions and assistant replies.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

LANDING_TABLES = ("upload_files", "upload_sheets", "deal_rows", "chat_turns")


def read_table(spark: SparkSession, landing_dir: str, name: str) -> DataFrame:
    """Read one landing table stored as ``<landing_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{landing_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Landing:
    """Handles on the landing tables of one landing folder (lazy, nothing is read yet)."""

    files: DataFrame
    sheets: DataFrame
    rows: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, landing_dir: str) -> "Landing":
        return cls(
            files=read_table(spark, landing_dir, "upload_files"),
            sheets=read_table(spark, landing_dir, "upload_sheets"),
            rows=read_table(spark, landing_dir, "deal_rows"),
        )


def chat_turns(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stored chat and agent turns."""
    return read_table(spark, landing_dir, "chat_turns")

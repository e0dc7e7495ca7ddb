"""The published deals table: cleaned files merged in upload order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealscope.operators.cleaning import DEALS_COLUMNS, clean_uploads


def mark_published(rows: DataFrame, key: Sequence[str] = ("row_seq",)) -> DataFrame:
    """``rows`` with ``_published``: no later upload replaces the row.

    Needs Deal_ID, uploaded_at, file_id and the columns of ``key``, which tell
    rows apart. Files apply in (uploaded_at, file_id) order, so for each Deal_ID
    other than 'Unknown' and null the row of the last file containing it wins.
    The winner per Deal_ID is found with a partial ``max_by`` aggregate
    (skew-safe for hot IDs) and joined back on ``key``.
    """
    mergeable = F.col("Deal_ID").isNotNull() & (F.col("Deal_ID") != "Unknown")
    winners = (rows.where(mergeable).groupBy("Deal_ID")
               .agg(F.max_by(F.struct(*key), F.struct("uploaded_at", "file_id")).alias("_row"))
               .select("_row.*", F.lit(True).alias("_wins")))
    return (rows.join(winners, list(key), "left")
            .withColumn("_published", ~mergeable | F.col("_wins").isNotNull()).drop("_wins"))


def merge_cleaned(cleaned: DataFrame, key: Sequence[str] = ("row_seq",)) -> DataFrame:
    """Upsert cleaned rows file by file, the latest upload winning per Deal_ID.

    Winning rows are kept whole, never merged. Rows that carry ``_published``
    already are not compared again; see :func:`mark_published` for the others.
    The result does not depend on how files are batched, and re-applying the
    same files changes nothing.
    """
    marked = cleaned if "_published" in cleaned.columns else mark_published(cleaned, key)
    return marked.where("_published").select(*DEALS_COLUMNS)


def merge_deals(files: DataFrame, sheets: DataFrame, rows: DataFrame) -> DataFrame:
    """The published deals table built from the landing tables."""
    return merge_cleaned(clean_uploads(files, sheets, rows, keep_internal=True))


def preview_rows(deals: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` deals in load order, numbered from 1.

    The sort is a top-n (``TakeOrderedAndProject``); only the n rows are then
    numbered, in one small partition.
    """
    head = deals.orderBy("row_seq").limit(n)
    return head.select(F.row_number().over(Window.orderBy("row_seq")).cast("bigint").alias("position"),
                       *DEALS_COLUMNS)

"""Deal rows from the cells of uploaded files: columns by name, cleaned file by file, merged in upload order.

Each sheet's header is turned once into the positions of the deal columns, a
small table that rows are joined with. No list of headers leaves the cluster, and
further columns, however many, cost nothing after reading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealscope.functions.text import null_missing_tokens, strip_ws
from dealscope.operators.cleaning import (BUSINESS_COLUMNS, DEAL_COLUMNS, clean_columns, column_mask, file_has, first_rows,
                                         summarize)
from dealscope.operators.joins import broadcast_if_small
from dealscope.operators.publish import merge_cleaned
from dealscope.operators.uploads import MONEY_ALIASES, MONEY_COLUMN

# Rows of a file in order: the sheet in the upper half, the row in the lower.
_SHEET = 1 << 32
_NUMBER = r"^[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _column_name(header: Column) -> Column:
    """The name cleaning uses for a header cell; null for a blank one."""
    name = strip_ws(header)
    return F.when(F.lower(name).isin(MONEY_ALIASES), F.lit(MONEY_COLUMN)).when(name != "", header)


def sheet_headers(lines: DataFrame) -> DataFrame:
    """(file_id, sheet_index, names): the standardized column names of each sheet by position."""
    return lines.where("row_num = 0").select(F.col("raw_id").alias("file_id"), "sheet_index", F.transform("cells", _column_name).alias("names"))


def upload_catalog(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Per readable file: upload time, sheets, and its column names in order of first appearance."""
    sheets = lines.where("row_num is null and error is null").groupBy("raw_id").agg(
        F.count("*").alias("sheet_count"), F.array_sort(F.collect_list(F.struct("sheet_index", "sheet_name"))).alias("sheets"))
    names = sheet_headers(lines).groupBy("file_id").agg(F.array_sort(F.collect_list(F.struct("sheet_index", "names"))).alias("headers"))
    names = names.select("file_id", F.array_distinct(F.array_compact(F.flatten("headers.names"))).alias("column_names"))
    return uploads.select("raw_id", "uploaded_at", "file_name").join(sheets, "raw_id").withColumnRenamed("raw_id", "file_id").join(names, "file_id", "left") \
        .select("file_id", "file_name", "uploaded_at", "sheet_count", F.col("sheets.sheet_name").alias("sheet_names"),
                F.coalesce("column_names", F.array().cast("array<string>")).alias("column_names"), F.lit(None).cast("string").alias("error"))


def _typed(text: Column, kind: str) -> Column:
    """Plain number text as its type; text columns stay as they are. Whole-number columns take no fractions."""
    if kind == "bigint":
        exact = F.when(text.rlike(_NUMBER), text).try_cast("decimal(38,6)")
        return F.when(exact == F.floor(exact), exact.try_cast("bigint"))
    return F.when(text.rlike(_NUMBER), text).try_cast("double")


def deal_cells(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """The rows below each header as landed deal rows: typed business columns and what cleaning needs of their file.

    If several columns of a sheet have the same name, as money columns do, the
    first value that isn't missing counts. row_seq orders the rows of a file.
    """
    places = sheet_headers(lines).select("file_id", "sheet_index", *[
        F.filter(F.transform("names", lambda n, i: F.when(n == name, i)), lambda i: i.isNotNull()).alias(f"_at_{k}") for k, name in enumerate(BUSINESS_COLUMNS)])
    files = catalog.select("file_id", "uploaded_at", column_mask(F.col("column_names")).alias("_colmask"))
    rows = lines.where("row_num > 0").select(F.col("raw_id").alias("file_id"), "sheet_index", "row_num", "cells") \
        .join(broadcast_if_small(places.join(files, "file_id")), ["file_id", "sheet_index"])

    def value(k: int) -> Column:
        found = F.transform(f"_at_{k}", lambda i: null_missing_tokens(F.get("cells", i)))
        return F.get(F.filter(found, lambda x: x.isNotNull()), F.lit(0))

    # Money and dates are parsed from text later on.
    texts = rows.select("file_id", (F.col("sheet_index") * _SHEET + F.col("row_num")).alias("row_seq"), "uploaded_at", "_colmask",
                        *[value(k).alias(name) for k, name in enumerate(BUSINESS_COLUMNS)])
    numbers = {name: _typed(F.col(name), kind) for name, kind in DEAL_COLUMNS if kind in ("bigint", "double") or name == "Campaign_Cost"}
    return texts.withColumns(numbers).withColumn("_dkey", F.col("Deal_ID"))


def first_deals(landed: DataFrame) -> DataFrame:
    """The first row per exact Deal_ID of each file that has the column, and all rows of other files."""
    first = first_rows(landed).select("file_id", F.col("kept_row_seq").alias("row_seq"))
    return landed.where(file_has("Deal_ID")).join(first, ["file_id", "row_seq"], "left_semi").unionByName(landed.where(~file_has("Deal_ID")))


def cleaned_deals(landed: DataFrame) -> DataFrame:
    """Typed, deduplicated and filled rows of each file, with ``_blanks`` and ``uploaded_at``."""
    return clean_columns(first_deals(landed))


def published(cleaned: DataFrame) -> DataFrame:
    """Cleaned rows merged in upload order, the latest file winning per Deal_ID, with their place in it."""
    return merge_cleaned(cleaned, ("file_id", "row_seq")).select(
        F.col("file_id").alias("raw_id"), F.shiftright("row_seq", 32).alias("sheet_index"), F.col("row_seq").bitwiseAND(_SHEET - 1).alias("row_num"), *BUSINESS_COLUMNS)


def upload_summary(catalog: DataFrame, landed: DataFrame, cleaned: DataFrame) -> DataFrame:
    """What cleaning did to each readable file."""
    return summarize(catalog, landed, cleaned).withColumnRenamed("file_id", "raw_id")


def upload_errors(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Files that add no rows, with the reason."""
    return uploads.select("raw_id", "file_name").join(lines.where("error is not null").select("raw_id", "error"), "raw_id")

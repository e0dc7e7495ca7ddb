"""Upload catalog: which files can be read, and which columns each file carries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.functions.text import strip_ws

# Header texts that name the deal value column, compared after stripping white
# space and lower-casing: revenue, deal_value, sales amount, sales_amount,
# deal value, amount.
MONEY_ALIASES = ["revenue", "deal_value", "sales amount", "sales_amount", "deal value", "amount"]
MONEY_COLUMN = "Deal_Value_USD"

# Extensions with a reader: comma-separated text and spreadsheet workbooks.
READERS = {"csv": "csv", "xlsx": "workbook", "xls": "workbook"}


def validate_upload_files(files: DataFrame) -> DataFrame:
    """Decide per uploaded file whether a reader exists for its extension.

    The extension is the text after the last '.', compared lower-cased. Files
    without a reader get ``accepted = false`` and the error text
    ``'Unsupported file type: <file_name>'``.
    """
    name = F.col("file_name")
    ext = F.when(F.instr(name, ".") > 0, F.lower(F.substring_index(name, ".", -1)))
    reader = F.lit(None).cast("string")
    for extension, kind in READERS.items():
        reader = F.when(ext == extension, F.lit(kind)).otherwise(reader)
    return (files
            .select("file_id", "file_name", reader.alias("reader"))
            .withColumn("accepted", F.col("reader").isNotNull())
            .withColumn("error", F.when(~F.col("accepted"),
                                        F.concat(F.lit("Unsupported file type: "), name))))


def standardize_headers(sheets: DataFrame) -> DataFrame:
    """One row per header cell with the column name cleaning uses for it.

    A header that is a money alias once stripped of surrounding white space and
    lower-cased becomes ``Deal_Value_USD``; every other header is kept as typed.
    """
    cells = sheets.select("sheet_id", F.posexplode("header").alias("position", "raw_header"))
    normalized = F.lower(strip_ws(F.col("raw_header")))
    return cells.select(
        "sheet_id",
        F.col("position").cast("bigint").alias("position"),
        "raw_header",
        F.when(normalized.isin(MONEY_ALIASES), F.lit(MONEY_COLUMN))
         .otherwise(F.col("raw_header")).alias("column_name"),
    )


def file_catalog(files: DataFrame, sheets: DataFrame) -> DataFrame:
    """Per accepted file: upload order, sheets, and its standardized column names.

    Columns: file_id, file_name, uploaded_at, sheet_count, sheet_names (by
    sheet_index), column_names (order of first appearance by sheet_index and
    header position, each once) and error. ``error`` is set when a sheet names
    the same column twice after standardization (for example two money
    aliases); such a file cannot be cleaned and yields an error row instead.
    The catalog has one row per file, so it is small next to the deal rows.
    """
    accepted = (validate_upload_files(files).where("accepted")
                .join(files.select("file_id", "uploaded_at"), "file_id"))
    sheet_files = sheets.select("sheet_id", "file_id", "sheet_index")
    cells = standardize_headers(sheets).join(sheet_files, "sheet_id")

    sheet_info = sheets.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("sheet_count"),
        F.transform(F.array_sort(F.collect_list(F.struct("sheet_index", "sheet_name"))),
                    lambda s: s["sheet_name"]).alias("sheet_names"),
    )
    # One aggregate per (file, column) gives the first position and whether a
    # sheet repeats the column (more cells than sheets holding it).
    per_column = cells.groupBy("file_id", "column_name").agg(
        F.min(F.struct("sheet_index", "position")).alias("first"),
        F.count(F.lit(1)).alias("_cells"), F.count_distinct("sheet_id").alias("_sheets"))
    columns = per_column.groupBy("file_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("first", "column_name"))),
                    lambda s: s["column_name"]).alias("column_names"),
        F.array_sort(F.collect_list(F.when(F.col("_cells") > F.col("_sheets"), F.col("column_name"))))
         .alias("_repeated"))
    columns = columns.withColumn("_repeated", F.when(F.size("_repeated") > 0, F.col("_repeated")))

    return (accepted
            .join(sheet_info, "file_id", "left")
            .join(columns, "file_id", "left")
            .select(
                "file_id", "file_name", "uploaded_at",
                F.coalesce("sheet_count", F.lit(0)).cast("bigint").alias("sheet_count"),
                F.coalesce("sheet_names", F.array().cast("array<string>")).alias("sheet_names"),
                F.coalesce("column_names", F.array().cast("array<string>")).alias("column_names"),
                F.when(F.col("_repeated").isNotNull(),
                       F.concat(F.lit("Duplicate column names after standardizing headers: "),
                                F.array_join("_repeated", ", "))).alias("error"),
            ))

"""File-by-file cleaning of landed deal rows.

Every accepted file is cleaned on its own, in this order: standardize headers,
keep the first landed row per Deal_ID, parse money and dates, count blanks,
fill blanks. Rows keep their landing sequence ``row_seq`` as a stable key.

Shuffles are kept few and narrow: replayed copies of a row are removed by one
shuffle on ``row_seq``; the first row per (file, Deal_ID) is found with a
partial ``min`` aggregate over key columns only and joined back on the unique
``row_seq``, so a Deal_ID or file holding a large share of rows never lands
whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealscope.functions.parsing import (canonical_date_text, date_text, money_from_double, money_text,
                                        parse_booking_date, parse_money, parse_money_text,
                                        timestamp_from_canonical)
from dealscope.functions.text import MISSING_TOKENS, null_missing_tokens
from dealscope.operators.joins import broadcast_if_small
from dealscope.operators.uploads import file_catalog, validate_upload_files

# The cleaned deal columns, in output order, with their types.
TEXT_COLUMNS = ["Deal_ID", "Customer_Name", "Customer_Segment", "Industry", "Region", "Product",
                "License_Type", "Deal_Stage", "Deal_Status", "Churn_Risk"]
DEAL_COLUMNS = [
    ("Deal_ID", "string"), ("Customer_Name", "string"), ("Customer_Segment", "string"),
    ("Industry", "string"), ("Region", "string"), ("Product", "string"),
    ("License_Type", "string"), ("Deal_Stage", "string"), ("Deal_Status", "string"),
    ("Churn_Risk", "string"), ("Deal_Value_USD", "decimal(18,2)"),
    ("Booking_Date", "timestamp_ntz"), ("Renewal_Date", "string"), ("Fiscal_Year", "bigint"),
    ("Quarter", "string"), ("Seats", "bigint"), ("Usage_Hours_Per_Month", "double"),
    ("Campaign_Source", "string"), ("Marketing_Channel", "string"), ("Impressions", "bigint"),
    ("Clicks", "bigint"), ("Leads_Generated", "bigint"), ("Campaign_Cost", "decimal(18,2)"),
    ("Web_Visits", "bigint"), ("Email_Open_Rate", "double"), ("Email_Click_Rate", "double"),
    ("Notes", "string"),
]
BUSINESS_COLUMNS = [name for name, _ in DEAL_COLUMNS]
DEALS_COLUMNS = ["file_id", "row_seq"] + BUSINESS_COLUMNS


def file_has(column: str) -> Column:
    """Whether the row's file carries ``column`` (bit i of ``_colmask`` for DEAL_COLUMNS[i])."""
    bit = 1 << BUSINESS_COLUMNS.index(column)
    return (F.col("_colmask").bitwiseAND(F.lit(bit)) != 0)


def column_mask(columns: Column) -> Column:
    """A bigint with bit i set when the column list holds DEAL_COLUMNS[i]."""
    mask = F.lit(0).cast("bigint")
    for i, name in enumerate(BUSINESS_COLUMNS):
        mask = mask + F.when(F.array_contains(columns, name), F.lit(1 << i)).otherwise(F.lit(0)).cast("bigint")
    return mask


# Whole landed rows that one task sorts: some 25 MB, which never have to leave memory.
ROWS_PER_TASK = 50_000


def dealt_out(rows: DataFrame) -> DataFrame:
    """``rows`` in parts by row_seq, as many as keep each part small, however many rows there are."""
    parts = rows.count() // ROWS_PER_TASK + 1
    return rows.repartition(max(parts, min(rows.sparkSession.sparkContext.defaultParallelism, 4 * parts)), "row_seq")


def landed_rows(files: DataFrame, sheets: DataFrame, rows: DataFrame,
                catalog: DataFrame | None = None) -> DataFrame:
    """Landed rows of cleanable accepted files, each ``row_seq`` once.

    Adds file_id, the file's upload time, ``_colmask`` (which business columns
    the file carries) and the dedup key ``_dkey`` (Deal_ID with missing tokens
    as null). Rows of rejected files and of files that fail to clean are left
    out, and replayed copies are dropped.
    """
    catalog = file_catalog(files, sheets) if catalog is None else catalog
    catalog = (catalog.where(F.col("error").isNull())
               .select("file_id", "uploaded_at", column_mask(F.col("column_names")).alias("_colmask")))
    # One row of file attributes per sheet (a join of the two catalogs), so
    # the deal rows are joined once. Replayed copies are dropped first, after
    # a hash shuffle on the unique row_seq (even, with no hot key); the sheet
    # join is then a broadcast when the sheet table is small (checked by a
    # count), or a sort-merge join whose hot sheets adaptive execution splits.
    per_sheet = broadcast_if_small(sheets.select("sheet_id", "file_id").join(catalog, "file_id"))
    return (dealt_out(rows).dropDuplicates(["row_seq"])
            .join(per_sheet, "sheet_id")
            .withColumn("_dkey", null_missing_tokens(F.col("Deal_ID"))))


def first_rows(landed: DataFrame, with_digest: bool = False) -> DataFrame:
    """The first (lowest ``row_seq``) row per exact Deal_ID within each file.

    Only files with a Deal_ID column take part; missing Deal_IDs of a file form
    one group. One row per group: file_id, _dkey, kept_row_seq and, when asked,
    _kept_hash (a digest of the kept row's business values as landed).
    """
    grouped = landed.where(file_has("Deal_ID")).groupBy("file_id", null_missing_tokens(F.col("Deal_ID")).alias("_dkey"))
    if not with_digest:
        return grouped.agg(F.min("row_seq").alias("kept_row_seq"))
    digest = F.col("_digest") if "_digest" in landed.columns else _landed_digest()
    return (grouped
            .agg(F.min_by(F.struct(F.col("row_seq").alias("kept_row_seq"), digest.alias("_kept_hash")),
                          F.col("row_seq")).alias("_first"))
            .select("file_id", "_dkey", "_first.kept_row_seq", "_first._kept_hash"))


def with_digest(rows: DataFrame) -> DataFrame:
    """``rows`` with ``_digest`` of their business values, computed once per row.

    Added before the rows are shuffled, it spares the report their other columns.
    """
    return rows.withColumn("_digest", _landed_digest())


def _landed_digest() -> Column:
    """A digest of the business columns as landed (nulls distinguished), in 16 bytes."""
    return F.unhex(F.md5(F.to_json(F.struct(*[F.col(c) for c in BUSINESS_COLUMNS]))))


def mark_kept(landed: DataFrame) -> DataFrame:
    """Landed rows with ``_kept``: the row survives the first-row-per-deal rule."""
    firsts = first_rows(landed).select(F.col("kept_row_seq").alias("row_seq"),
                                       F.lit(True).alias("_first"))
    return (landed.join(firsts, "row_seq", "left")
            .withColumn("_kept", ~file_has("Deal_ID") | F.col("_first").isNotNull())
            .drop("_first"))


def dedup_report(landed: DataFrame) -> DataFrame:
    """Every landed row with the row that survives for it.

    Columns: file_id, row_seq, Deal_ID (as landed), kept, kept_row_seq,
    same_values (the row equals its kept row in every business column),
    has_id (the file has a Deal_ID column) and uploaded_at.
    Files without a Deal_ID column keep every row.
    """
    firsts = first_rows(landed, with_digest=True).select(
        F.col("file_id").alias("_f_file"), F.col("_dkey").alias("_f_dkey"), "kept_row_seq", "_kept_hash")
    # Missing Deal_IDs form one group, so the key match is null-safe.
    joined = landed.join(firsts, (F.col("file_id") == F.col("_f_file"))
                         & null_missing_tokens(F.col("Deal_ID")).eqNullSafe(F.col("_f_dkey")), "left")
    has_id = file_has("Deal_ID")
    kept_seq = F.when(has_id, F.col("kept_row_seq")).otherwise(F.col("row_seq"))
    return joined.select(
        "file_id", "row_seq", "Deal_ID",
        (kept_seq == F.col("row_seq")).alias("kept"),
        kept_seq.alias("kept_row_seq"),
        F.when(has_id, (F.col("_digest") if "_digest" in landed.columns else _landed_digest())
               == F.col("_kept_hash")).otherwise(F.lit(True)).alias("same_values"),
        has_id.alias("has_id"), "uploaded_at",
    )


def kept_keys(report: DataFrame) -> DataFrame:
    """file_id, row_seq, uploaded_at and cleaned Deal_ID (null if missing) of the kept rows of a dedup report."""
    return report.where("kept").select(
        "file_id", "row_seq", "uploaded_at", F.when(F.col("has_id"), null_missing_tokens(F.col("Deal_ID"))).alias("Deal_ID"))


def parse_landed(df: DataFrame) -> DataFrame:
    """Add the parsed money, booking date and campaign cost of landed rows.

    Parsing runs in stages of separate projections, so each intermediate text
    is computed once per row and the generated code stays small.
    """
    staged = df.withColumns({"_money_text": money_text("Deal_Value_USD"),
                             "_date_text": date_text("Booking_Date")})
    staged = staged.withColumns({"_money": parse_money_text(F.col("_money_text")),
                                 "_date_iso": canonical_date_text(F.col("_date_text"))})
    return staged.withColumns({"_booked": timestamp_from_canonical(F.col("_date_iso")),
                               "_cost": money_from_double("Campaign_Cost")}
                              ).drop("_money_text", "_date_text", "_date_iso")


def _clean_value(name: str, dtype: str) -> tuple[Column, Column]:
    """(filled value, is-missing flag) of one business column of a parsed row."""
    raw = F.col(name)
    if name == "Deal_Value_USD":
        return F.coalesce(F.col("_money"), F.lit(0).cast(dtype)), F.col("_money").isNull()
    if name == "Booking_Date":
        return F.col("_booked"), F.col("_booked").isNull()
    if name == "Campaign_Cost":
        return F.coalesce(F.col("_cost"), F.lit(0).cast(dtype)), F.col("_cost").isNull()
    if dtype == "string":
        missing = raw.isNull() | raw.isin(MISSING_TOKENS)
        return F.when(missing, F.lit("Unknown")).otherwise(raw), missing
    if dtype == "double":
        missing = raw.isNull() | F.isnan(raw)
        return F.when(missing, F.lit(0.0)).otherwise(raw), missing
    return F.coalesce(raw, F.lit(0).cast(dtype)), raw.isNull()


def clean_columns(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse and fill the business columns of landed rows, per the row's own file.

    Missing text becomes 'Unknown' and missing numbers 0 in the file's own
    columns; Booking_Date stays null; columns the file lacks stay null. Adds
    ``_blanks``, the number of missing cells of the row before filling, and
    carries the ``keep`` columns through unchanged.
    """
    parsed = parse_landed(df)
    flags = parsed.select("*", *[file_has(name).alias(f"_has_{i}") for i, (name, _) in enumerate(DEAL_COLUMNS)])
    values, blanks = [], []
    for i, (name, dtype) in enumerate(DEAL_COLUMNS):
        has = F.col(f"_has_{i}")
        value, missing = _clean_value(name, dtype)
        values.append(F.when(has, value).cast(dtype).alias(name))
        blanks.append((has & missing).cast("int"))
    total = blanks[0]
    for b in blanks[1:]:
        total = total + b
    return flags.select("file_id", "row_seq", *values, total.cast("bigint").alias("_blanks"),
                        "uploaded_at", *keep)


def clean_uploads(files: DataFrame, sheets: DataFrame, rows: DataFrame,
                  keep_internal: bool = False) -> DataFrame:
    """Clean every accepted uploaded file into typed deal rows, one per kept row."""
    kept = mark_kept(landed_rows(files, sheets, rows)).where("_kept")
    cleaned = clean_columns(kept)
    return cleaned if keep_internal else cleaned.select(*DEALS_COLUMNS)


def cleaning_summary(files: DataFrame, sheets: DataFrame, rows: DataFrame) -> DataFrame:
    """Per accepted file, the counts the cleaning reports.

    sheet_count and sheet_names come from the sheet catalog (empty sheets
    included); total_rows_before counts landed rows (a replayed row once);
    total_rows_after counts kept rows; blanks_fixed counts missing cells of the
    file's own columns among kept rows after parsing; column_names are the
    standardized names in order of first appearance.
    """
    landed = mark_kept(landed_rows(files, sheets, rows))
    counts = (clean_columns(landed.where("_kept")).groupBy("file_id")
              .agg(F.count(F.lit(1)).alias("total_rows_after"), F.sum("_blanks").alias("blanks_fixed")))
    before = landed.groupBy("file_id").agg(F.count(F.lit(1)).alias("total_rows_before"))
    catalog = file_catalog(files, sheets).where(F.col("error").isNull())
    out = (catalog.join(before, "file_id", "left").join(counts, "file_id", "left")
           .select(
               "file_id", "sheet_count", "sheet_names",
               F.coalesce("total_rows_before", F.lit(0)).cast("bigint").alias("total_rows_before"),
               F.coalesce("total_rows_after", F.lit(0)).cast("bigint").alias("total_rows_after"),
               F.coalesce("blanks_fixed", F.lit(0)).cast("bigint").alias("blanks_fixed"),
               F.size("column_names").cast("bigint").alias("columns_detected"),
               "column_names"))
    return out.select(
        "file_id", "sheet_count", "sheet_names", "total_rows_before", "total_rows_after",
        (F.col("total_rows_before") - F.col("total_rows_after")).alias("duplicates_removed"),
        "blanks_fixed", "columns_detected", "column_names")


def cleaning_errors(files: DataFrame, sheets: DataFrame) -> DataFrame:
    """Files that cannot be cleaned: rejected types and conflicting headers.

    One row per such file with its error text; none of its rows is published.
    """
    rejected = validate_upload_files(files).where(~F.col("accepted")).select("file_id", "file_name", "error")
    failed = file_catalog(files, sheets).where(F.col("error").isNotNull()).select("file_id", "file_name", "error")
    return rejected.unionByName(failed)


def rejected_upload_rows(files: DataFrame, sheets: DataFrame, rows: DataFrame) -> DataFrame:
    """Landed rows of files without a reader, whole and as landed, each ``row_seq`` once, with the reason."""
    rejected = validate_upload_files(files).where(~F.col("accepted")).select("file_id", "file_name", "error")
    per_sheet = broadcast_if_small(sheets.select("sheet_id", "file_id").join(rejected, "file_id"))
    return (rows.join(per_sheet, "sheet_id").dropDuplicates(["row_seq"])
            .select("row_seq", "file_id", "file_name", "error", "sheet_id", "row_num", *BUSINESS_COLUMNS))


def dedup_deals(files: DataFrame, sheets: DataFrame, rows: DataFrame) -> DataFrame:
    """Which landed row survives for every landed row of an accepted file."""
    return dedup_report(landed_rows(files, sheets, rows)).select(
        "file_id", "row_seq", "Deal_ID", "kept", "kept_row_seq")


def dropped_duplicates(files: DataFrame, sheets: DataFrame, rows: DataFrame) -> DataFrame:
    """The quarantine: rows removed by the first-row-per-deal rule, with their survivor."""
    return (dedup_report(landed_rows(files, sheets, rows)).where(~F.col("kept"))
            .select("file_id", "row_seq", "Deal_ID", "kept_row_seq", "same_values"))


def parse_failures(files: DataFrame, sheets: DataFrame, rows: DataFrame) -> DataFrame:
    """Kept rows whose money or booking date text was present but did not parse."""
    kept = mark_kept(landed_rows(files, sheets, rows)).where("_kept")
    checks = [("Deal_Value_USD", parse_money), ("Booking_Date", parse_booking_date)]
    parts = []
    for name, parser in checks:
        raw = F.col(name)
        present = null_missing_tokens(raw).isNotNull()
        parts.append(kept.where(present & parser(raw).isNull())
                     .select("file_id", "row_seq", F.lit(name).alias("column"), raw.alias("raw")))
    return parts[0].unionByName(parts[1])


def parsed_money(rows: DataFrame) -> DataFrame:
    """Every landed row's money text with its exact amount (null when unreadable)."""
    return (rows.select("row_seq", "Deal_Value_USD").dropDuplicates(["row_seq"])
            .select("row_seq", F.col("Deal_Value_USD").alias("raw"),
                    parse_money("Deal_Value_USD").alias("value")))


def parsed_booking_dates(rows: DataFrame) -> DataFrame:
    """Every landed row's booking date text with its timestamp (null when invalid)."""
    return (rows.select("row_seq", "Booking_Date").dropDuplicates(["row_seq"])
            .select("row_seq", F.col("Booking_Date").alias("raw"),
                    parse_booking_date("Booking_Date").alias("booking_ts")))


def clean_kept(landed: DataFrame, kept: DataFrame) -> DataFrame:
    """Cleaned kept rows, with ``_blanks``, ``uploaded_at``, money and date text that can't be read, and ``_published``.

    ``kept`` has row_seq and ``_published`` of the rows that stay. Landed rows
    are already dealt out by row_seq, so the join moves only these two columns.
    """
    rows = landed.join(kept.select("row_seq", "_published"), "row_seq").withColumns(
        {"_money_raw": F.col("Deal_Value_USD"), "_date_raw": F.col("Booking_Date")})
    cleaned = clean_columns(rows, keep=("_money_raw", "_date_raw", "_published", "_money", "_booked"))
    return cleaned.withColumns({"_money_raw": F.when(F.col("_money").isNull(), F.col("_money_raw")),
                                "_date_raw": F.when(F.col("_booked").isNull(), F.col("_date_raw"))}).drop("_money", "_booked")


def summarize(catalog: DataFrame, report: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Cleaning summary per cleanable accepted file from the dedup report and cleaned rows."""
    before = report.groupBy("file_id").agg(F.count(F.lit(1)).alias("total_rows_before"))
    after = cleaned.groupBy("file_id").agg(F.count(F.lit(1)).alias("total_rows_after"),
                                           F.sum("_blanks").alias("blanks_fixed"))
    out = (catalog.where(F.col("error").isNull()).join(before, "file_id", "left").join(after, "file_id", "left")
           .select("file_id", "sheet_count", "sheet_names",
                   F.coalesce("total_rows_before", F.lit(0)).cast("bigint").alias("total_rows_before"),
                   F.coalesce("total_rows_after", F.lit(0)).cast("bigint").alias("total_rows_after"),
                   F.coalesce("blanks_fixed", F.lit(0)).cast("bigint").alias("blanks_fixed"),
                   F.size("column_names").cast("bigint").alias("columns_detected"), "column_names"))
    return out.select("file_id", "sheet_count", "sheet_names", "total_rows_before", "total_rows_after",
                      (F.col("total_rows_before") - F.col("total_rows_after")).alias("duplicates_removed"),
                      "blanks_fixed", "columns_detected", "column_names")


def failures_of(cleaned: DataFrame) -> DataFrame:
    """Parse failures of cleaned rows that carry the money and date text that can't be read."""
    parts = []
    for name, raw_col, parsed in [("Deal_Value_USD", "_money_raw", parse_money),
                                  ("Booking_Date", "_date_raw", parse_booking_date)]:
        raw = F.col(raw_col)
        present = null_missing_tokens(raw).isNotNull()
        parts.append(cleaned.where(present & parsed(raw).isNull())
                     .select("file_id", "row_seq", F.lit(name).alias("column"), raw.alias("raw")))
    return parts[0].unionByName(parts[1])

"""Cleaning rules on small landing tables built here, odd rows included."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dealscope.operators import cleaning, publish, uploads
from dealscope.plans import ingest
from dealscope.plans.common import published_deals

FILE_COLS = "file_id bigint, file_name string, uploaded_at timestamp, uploaded_by string, byte_size bigint"
SHEET_COLS = "sheet_id bigint, file_id bigint, sheet_index bigint, sheet_name string, header array<string>"


def _row_schema():
    names = ["row_seq bigint", "sheet_id bigint", "row_num bigint", "loaded_at timestamp"]
    for name, dtype in cleaning.DEAL_COLUMNS:
        if name in ("Deal_Value_USD", "Booking_Date"):
            dtype = "string"
        elif name == "Campaign_Cost":
            dtype = "double"
        elif dtype == "timestamp_ntz":
            dtype = "string"
        names.append(f"{name} {dtype}")
    return ", ".join(names)


def _row(seq, sheet, num, **values):
    cols = [c for c, _ in cleaning.DEAL_COLUMNS]
    return (seq, sheet, num, datetime.datetime(2024, 1, 1)) + tuple(values.get(c) for c in cols)


@pytest.fixture()
def landing(spark):
    t0 = datetime.datetime(2024, 1, 1)
    files = spark.createDataFrame([
        (1, "deals.csv", t0, "a", 10),
        (2, "later.XLSX", t0 + datetime.timedelta(days=1), "b", 10),
        (3, "notes.txt", t0, "c", 10),
        (4, "no_ids.xlsx", t0 + datetime.timedelta(days=2), "d", 10),
    ], FILE_COLS)
    sheets = spark.createDataFrame([
        (10, 1, 0, "Sheet1", ["Deal_ID", "Customer_Name", "Region", " Sales Amount ", "Booking_Date", "Seats"]),
        (20, 2, 0, "FY24", ["Revenue", "Deal_ID", "Seats"]),
        (21, 2, 1, "Empty", ["Deal_ID", "Notes"]),
        (30, 3, 0, "Sheet1", ["Deal_ID"]),
        (40, 4, 0, "Sheet1", ["Customer_Name", "Amount"]),
    ], SHEET_COLS)
    rows = spark.createDataFrame([
        _row(1, 10, 1, Deal_ID="id1", Customer_Name="Acme", Region="EMEA", Deal_Value_USD="$1,200.50",
             Booking_Date="2024-01-15", Seats=10),
        _row(2, 10, 2, Deal_ID="id1", Customer_Name="Acme", Region="EMEA", Deal_Value_USD="999",
             Booking_Date="2024-01-16", Seats=11),
        _row(3, 10, 3, Deal_ID="id2", Customer_Name=None, Region="NA", Deal_Value_USD="oops",
             Booking_Date="2024-02-30", Seats=None),
        _row(4, 10, 4, Deal_ID=None, Customer_Name="Birch", Region="APAC", Deal_Value_USD="300",
             Booking_Date="2024-03-01", Seats=5),
        _row(5, 10, 5, Deal_ID="", Customer_Name="Cedar", Region="APAC", Deal_Value_USD="400",
             Booking_Date="2024-03-02", Seats=6),
        _row(6, 10, 6, Deal_ID="id3", Customer_Name="Dune", Region="EMEA", Deal_Value_USD="-$50",
             Booking_Date=None, Seats=2),
        # A replayed landing of row 6: same row_seq, identical values.
        _row(6, 10, 6, Deal_ID="id3", Customer_Name="Dune", Region="EMEA", Deal_Value_USD="-$50",
             Booking_Date=None, Seats=2),
        _row(7, 20, 1, Deal_ID="id2", Deal_Value_USD="999", Seats=5),
        _row(8, 20, 2, Deal_ID="id4", Deal_Value_USD="300", Seats=7),
        _row(9, 30, 1, Deal_ID="id9"),
        _row(10, 40, 1, Customer_Name="Elm", Deal_Value_USD="5"),
        _row(11, 40, 2, Customer_Name="Elm", Deal_Value_USD="5"),
    ], _row_schema())
    return files, sheets, rows


def test_validation_rejects_unsupported_types(spark, landing):
    files, _, _ = landing
    out = {r.file_id: r for r in uploads.validate_upload_files(files).collect()}
    assert out[2].reader == "workbook" and out[2].accepted
    assert not out[3].accepted and out[3].error == "Unsupported file type: notes.txt"


def test_clean_keeps_first_row_and_fills_blanks(spark, landing):
    cleaned = {r.row_seq: r for r in cleaning.clean_uploads(*landing).collect()}
    assert sorted(cleaned) == [1, 3, 4, 6, 7, 8, 10, 11]
    assert cleaned[1].Deal_Value_USD == Decimal("1200.50")
    assert cleaned[3].Customer_Name == "Unknown" and cleaned[3].Region == "Unknown"
    assert cleaned[3].Deal_Value_USD == Decimal("0.00") and cleaned[3].Booking_Date is None
    assert cleaned[3].Seats == 0
    assert cleaned[4].Deal_ID == "Unknown"
    assert cleaned[6].Deal_Value_USD == Decimal("-50.00")
    assert cleaned[1].Booking_Date == datetime.datetime(2024, 1, 15)
    # Columns a file lacks stay null; the file's own columns are filled.
    assert cleaned[7].Region is None and cleaned[7].Notes == "Unknown"
    assert cleaned[10].Deal_ID is None


def test_summary_counts(spark, landing):
    summary = {r.file_id: r for r in cleaning.cleaning_summary(*landing).collect()}
    first = summary[1]
    assert (first.total_rows_before, first.total_rows_after, first.duplicates_removed) == (6, 4, 2)
    assert first.blanks_fixed == 7 and first.columns_detected == 6
    assert first.sheet_names == ["Sheet1"]
    second = summary[2]
    assert second.sheet_count == 2 and second.sheet_names == ["FY24", "Empty"]
    assert second.column_names == ["Deal_Value_USD", "Deal_ID", "Seats", "Notes"]
    assert 3 not in summary
    assert summary[4].duplicates_removed == 0


def test_quarantine_lists_removed_rows(spark, landing):
    removed = {r.row_seq: r for r in cleaning.dropped_duplicates(*landing).collect()}
    assert removed[2].kept_row_seq == 1 and removed[2].same_values is False
    assert removed[5].kept_row_seq == 4


def test_merge_takes_latest_upload(spark, landing):
    merged = {r.row_seq: r for r in publish.merge_deals(*landing).collect()}
    # id2 is in both files; the later upload (file 2) wins.
    assert 3 not in merged and 7 in merged
    assert {10, 11} <= set(merged)


def test_parse_failures_report(spark, landing):
    failures = {(r.row_seq, r.column): r.raw for r in cleaning.parse_failures(*landing).collect()}
    assert failures == {(3, "Deal_Value_USD"): "oops", (3, "Booking_Date"): "2024-02-30"}


def test_cleaning_twice_changes_nothing(spark, landing):
    files, sheets, rows = landing
    once = cleaning.clean_uploads(files, sheets, rows)
    relanded = once.join(rows.select("row_seq", "sheet_id", "row_num", "loaded_at").dropDuplicates(["row_seq"]),
                         "row_seq")
    relanded = relanded.select(
        "row_seq", "sheet_id", "row_num", "loaded_at",
        *[relanded[c].cast("string").alias(c) if c in ("Deal_Value_USD", "Booking_Date") else
          relanded[c].cast("double").alias(c) if c == "Campaign_Cost" else relanded[c]
          for c, _ in cleaning.DEAL_COLUMNS])
    twice = cleaning.clean_uploads(files, sheets, relanded)
    first = sorted((r.row_seq, r.Customer_Name, r.Region, r.Seats, r.Deal_Value_USD) for r in once.collect())
    second = sorted((r.row_seq, r.Customer_Name, r.Region, r.Seats, r.Deal_Value_USD) for r in twice.collect())
    assert first == second


def test_whole_rows_are_shuffled_once(spark, landing):
    """However large the tables are, only keys move again after landed rows are dealt out by row_seq."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        landed = cleaning.landed_rows(*landing)
        report = cleaning.dedup_report(cleaning.landed_rows(landing[0], landing[1], cleaning.with_digest(landing[2]))).localCheckpoint()
        kept = publish.mark_published(cleaning.kept_keys(report)).localCheckpoint()
        deals = publish.merge_cleaned(cleaning.clean_kept(landed, kept))
        shuffles = deals._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(row_seq")
        assert shuffles == 2, "one of the landed rows, one of the kept keys"
        assert sorted(deals.collect()) == sorted(publish.merge_deals(*landing).collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_parts_of_landed_rows_do_not_grow_with_the_table(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "ROWS_PER_TASK", 100)
    parts = cleaning.dealt_out(spark.range(5000).withColumnRenamed("id", "row_seq")).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in parts) == 5000 and max(r["count"] for r in parts) < 200


def test_deals_are_not_written_beside_the_cleaned_rows(spark, small_dir):
    files = ingest.clean_uploads(spark, small_dir).inputFiles()
    assert files and sorted(published_deals(spark, small_dir).inputFiles()) == sorted(files)


def test_only_unreadable_money_and_dates_are_kept_as_text(spark, landing):
    landed = cleaning.landed_rows(*landing)
    kept = publish.mark_published(cleaning.kept_keys(cleaning.dedup_report(landed)))
    cleaned = cleaning.clean_kept(landed, kept).localCheckpoint()
    assert cleaned.where("_date_raw is not null and Booking_Date is not null").count() == 0
    assert sorted(cleaning.failures_of(cleaned).collect()) == sorted(cleaning.parse_failures(*landing).collect())

"""The jobs that write their outputs produce every table, and the tables read back."""

from __future__ import annotations

import os

import pytest

from dealscope.plans import ingest, marketing, sales


def test_ingest_writes_every_output(spark, small_dir, scratch_dir):
    paths = ingest.run_ingest(spark, small_dir, os.path.join(scratch_dir, "ingest"))
    assert set(paths) == {"deals", "cleaned", "cleaning_summary", "cleaning_errors", "rejected_rows", "quarantine", "parse_failures"}
    counts = {name: spark.read.parquet(path).count() for name, path in paths.items()}
    assert counts["deals"] > 0 and counts["cleaned"] >= counts["deals"]
    assert counts["cleaning_summary"] == ingest.cleaning_summary(spark, small_dir).count()


def test_every_landed_row_is_cleaned_dropped_or_rejected(spark, medium_dir):
    read = lambda name: spark.read.parquet(f"{medium_dir}/{name}.parquet")
    known = read("deal_rows").join(read("upload_sheets").join(read("upload_files"), "file_id"), "sheet_id", "left_semi")
    failed = ingest.cleaning_errors(spark, medium_dir).where("error not like 'Unsupported%'").count()
    assert failed == 0
    rejected = ingest.rejected_upload_rows(spark, medium_dir)
    parts = [rejected, ingest.clean_uploads(spark, medium_dir), ingest.dropped_duplicates(spark, medium_dir)]
    found = [r.row_seq for part in parts for r in part.select("row_seq").collect()]
    assert rejected.count() > 0
    assert sorted(found) == sorted(r.row_seq for r in known.select("row_seq").distinct().collect())


def test_dashboard_and_marketing_jobs_write_their_tables(spark, small_dir, scratch_dir):
    paths = sales.run_dashboard(spark, small_dir, os.path.join(scratch_dir, "dashboard"))
    counts = {name: spark.read.parquet(path).count() for name, path in paths.items()}
    assert counts.pop("sales_kpis") == 1 and len(counts) == 5
    assert sum(counts.values()) == sales.sales_dashboard(spark, small_dir, None, None).count()
    chosen = sales.run_dashboard(spark, small_dir, os.path.join(scratch_dir, "chosen"), sales.EXAMPLE_YEARS, sales.EXAMPLE_REGIONS)
    assert sum(spark.read.parquet(path).count() for name, path in chosen.items() if name != "sales_kpis") \
        == sales.sales_dashboard(spark, small_dir).count() < sum(counts.values())
    paths = marketing.run_marketing_report(spark, small_dir, os.path.join(scratch_dir, "marketing"))
    assert len(paths) == 6
    assert spark.read.parquet(paths["marketing_funnel"]).count() == 4
    assert spark.read.parquet(paths["marketing_kpis"]).collect() == marketing.marketing_kpis(spark, small_dir).collect()
    with pytest.raises(ValueError, match="No deals match"):
        marketing.run_marketing_report(spark, small_dir, os.path.join(scratch_dir, "none"), sources=["No such campaign"])

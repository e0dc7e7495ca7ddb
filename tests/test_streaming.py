"""The ingest stream, fed in shuffled batches with replays and a restart, ends at the batch result."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from dealscope.operators import marketing, publish, segments
from dealscope.sources.landing import Landing
from dealscope.streaming import deals as stream
from tests.helpers import same_rows


def _write_batches(spark, source_dir, target_dir, parts):
    """Copy the catalog tables; split deal rows into shuffled files, some rows landing twice."""
    for table in ("upload_files", "upload_sheets"):
        spark.read.parquet(f"{source_dir}/{table}.parquet").write.parquet(f"{target_dir}/{table}.parquet")
    rows = spark.read.parquet(f"{source_dir}/deal_rows.parquet")
    bucket = F.pmod(F.xxhash64("row_seq", F.lit(7)), F.lit(parts))
    replays = rows.where(F.pmod(F.col("row_seq"), F.lit(13)) == 0).withColumn("_b", F.lit(parts - 1))
    batches = rows.withColumn("_b", bucket).unionByName(replays)
    folder = f"{target_dir}/deal_rows.parquet"
    paths = []
    for b in range(parts):
        path = f"{folder}/part-{b:03d}.parquet"
        batches.where(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(path + ".tmp")
        paths.append(path)
    return folder, paths


def test_stream_matches_batch_after_restart(spark, small_dir, scratch_dir):
    landing_dir = os.path.join(scratch_dir, "landing")
    staging = os.path.join(scratch_dir, "staging")
    folder, paths = _write_batches(spark, small_dir, staging, parts=4)
    os.makedirs(os.path.join(landing_dir, "deal_rows.parquet"))
    for table in ("upload_files", "upload_sheets"):
        os.rename(os.path.join(staging, f"{table}.parquet"), os.path.join(landing_dir, f"{table}.parquet"))
    state_root = os.path.join(scratch_dir, "state")

    def land(i):
        src = paths[i] + ".tmp"
        for name in os.listdir(src):
            if name.endswith(".parquet"):
                os.rename(os.path.join(src, name),
                          os.path.join(landing_dir, "deal_rows.parquet", f"batch-{i}-{name}"))

    # Later batches land first; the stream stops after two of them and restarts.
    land(3)
    land(1)
    stream.run_to_end(spark, landing_dir, state_root, max_files_per_trigger=1)
    land(0)
    land(2)
    state = stream.run_to_end(spark, landing_dir, state_root, max_files_per_trigger=1)

    batch = Landing.load(spark, landing_dir)
    expected = publish.merge_deals(batch.files, batch.sheets, batch.rows)
    assert same_rows(stream.published(spark, state).collect(), expected.collect())
    assert same_rows(stream.funnel(spark, state).collect(), marketing.marketing_funnel(expected).collect())
    assert same_rows(stream.customer_features(spark, state).collect(),
                     segments.customer_features(expected).collect())
    month_expected = (expected.where(F.col("Booking_Date").isNotNull())
                      .groupBy(F.trunc("Booking_Date", "month").alias("month"))
                      .agg(F.sum("Deal_Value_USD").cast("decimal(28,2)").alias("revenue"),
                           F.count(F.lit(1)).alias("deals")))
    assert same_rows(stream.revenue_by_month(spark, state).collect(), month_expected.collect())


def test_rows_wait_for_their_sheet(spark, small_dir, scratch_dir):
    """Rows that land before their sheet or file is registered are published once it is."""
    whole = Landing.load(spark, small_dir)
    state = stream.StreamState(os.path.join(scratch_dir, "late-state"))
    first, second = (whole.rows.where(F.pmod("row_seq", F.lit(10)) < 9), whole.rows.where(F.pmod("row_seq", F.lit(10)) == 9))
    some_files = whole.files.where(F.pmod("file_id", F.lit(3)) != 0)
    some_sheets = whole.sheets.where(F.pmod("file_id", F.lit(3)) != 1)
    stream.upsert_batch(spark, state, some_files, some_sheets, first, 0)
    assert state.latest(spark, "pending").count() > 0
    stream.upsert_batch(spark, state, whole.files, whole.sheets, second, 1)
    assert state.latest(spark, "pending").count() == 0
    expected = publish.merge_deals(whole.files, whole.sheets, whole.rows)
    assert same_rows(stream.published(spark, state).collect(), expected.collect())
    assert same_rows(stream.funnel(spark, state).collect(), marketing.marketing_funnel(expected).collect())
    assert same_rows(stream.customer_features(spark, state).collect(), segments.customer_features(expected).collect())


def test_first_rows_are_written_once(spark, small_dir, scratch_dir):
    """The first deals of a stream are the source of its rollups; no further copy of the rows is kept."""
    landed = Landing.load(spark, small_dir)
    state = stream.StreamState(os.path.join(scratch_dir, "first-state"))

    def copies() -> set[str]:
        # The folder of the Spark checkpoints, and the shared folder it lies in.
        own = spark.sparkContext.getCheckpointDir().removeprefix("file:")
        return {os.path.join(base, name) for base in (own, os.path.dirname(own)) if os.path.isdir(base) for name in os.listdir(base)
                if name.startswith(("rdd-", "stream-"))}

    before = copies()
    stream.upsert_batch(spark, state, landed.files, landed.sheets, landed.rows, 0)
    assert copies() == before
    assert state.latest(spark, "deals").count() > 0 and state.latest(spark, "customers").count() > 0

"""Streaming ingest: keep the published deals and their rollups current as rows land.

``deal_rows`` is read with Structured Streaming. Each micro-batch is cleaned
with the same column rules as the batch job and upserted into a versioned
state table under the checkpoint folder:

* Every cleaned row gets a merge key. Rows with a real Deal_ID compete across
  files; rows with a missing or 'Unknown' Deal_ID compete only within their
  file; rows of files without a Deal_ID column never compete. Within a key
  the winner is the row of the latest upload (uploaded_at, file_id) and,
  inside that file, the lowest row_seq. That rule is an associative maximum,
  so batches may arrive in any order, late, or twice, and the state after
  all rows equals the batch merge.
* Epoch ``e`` reads the state of the latest committed epoch before ``e`` and
  overwrites version ``e``; a re-run of an epoch after a failure rewrites the
  same version, so restarts neither lose nor double count rows.
* Each upsert emits retractions of superseded rows and insertions of new
  winners; the month, funnel and customer rollups apply those deltas.
* Rows whose sheet or file is not registered yet wait in the state's pending
  table and take part in every following batch until it is.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dealscope.functions.numeric import month_start
from dealscope.operators.cleaning import DEAL_COLUMNS, DEALS_COLUMNS, clean_columns, file_has, landed_rows
from dealscope.operators.joins import broadcast_if_small
from dealscope.session import new_run_dir, tune_for_jobs

TABLES = ("deals", "months", "funnel", "customers", "pending")
# What the rollups read of a changed deal.
ROLLUP_COLUMNS = ("Booking_Date", "Deal_Value_USD", "Deal_Status", "Impressions", "Clicks", "Leads_Generated", "Customer_Name",
                  "Deal_ID", "Seats", "Usage_Hours_Per_Month")


def _merge_key() -> Column:
    dkey = F.col("_dkey")
    return (F.when(~file_has("Deal_ID"), F.concat(F.lit("R:"), F.col("row_seq").cast("string")))
            .when(dkey.isNull(), F.concat(F.lit("N:"), F.col("file_id").cast("string")))
            .when(dkey == "Unknown", F.concat(F.lit("U:"), F.col("file_id").cast("string")))
            .otherwise(F.concat(F.lit("D:"), dkey)))


def _rank_key() -> Column:
    """Larger wins: later upload, then later file id, then lower row_seq."""
    return F.struct("uploaded_at", "file_id", (-F.col("row_seq")).alias("_neg_seq"))


def candidates(files: DataFrame, sheets: DataFrame, batch: DataFrame) -> DataFrame:
    """Cleaned rows of one batch, reduced to the best row per merge key."""
    keyed = landed_rows(files, sheets, batch).withColumn("_key", _merge_key())
    best = (keyed.groupBy("_key").agg(F.max_by(F.col("row_seq"), _rank_key()).alias("row_seq"))
            .select("row_seq"))
    winners = keyed.join(best, "row_seq", "left_semi")
    return clean_columns(winners, keep=("_key",)).drop("_blanks")


@dataclass(frozen=True)
class StreamState:
    """Where a deal stream keeps its checkpoint and versioned tables."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def version_dir(self, table: str, epoch: int) -> str:
        return f"{self.root}/{table}/epoch={epoch}"

    def latest(self, spark: SparkSession, table: str, before: int | None = None) -> DataFrame | None:
        """The table as of the latest committed epoch (optionally before ``before``)."""
        epochs = _committed_epochs(spark, f"{self.root}/{table}")
        if before is not None:
            epochs = [e for e in epochs if e < before]
        if not epochs:
            return None
        return spark.read.parquet(self.version_dir(table, max(epochs)))


def _is_directory(spark: SparkSession, path_text: str) -> bool:
    """Whether a path is a folder (through the Hadoop file system of the path)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(path_text)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(path) and fs.getFileStatus(path).isDirectory()


def _committed_epochs(spark: SparkSession, table_dir: str) -> list[int]:
    """Epoch numbers whose version folder holds a completed write (_SUCCESS)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table_dir)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    epochs = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("epoch=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            epochs.append(int(name.split("=", 1)[1]))
    return sorted(epochs)


def _deltas(old: DataFrame, new_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(next deals state, signed changes) after upserting ``new_rows`` into ``old``.

    Only keys the batch touches are re-contested: the state is split by a
    semi and an anti join against the batch's keys (small batches are
    broadcast by adaptive execution), so the aggregation and the change
    detection grow with the batch, not with the state.
    """
    keys = new_rows.select("_key")
    old_hit = old.join(keys, "_key", "left_semi")
    old_rest = old.join(keys, "_key", "left_anti")
    contest = old_hit.unionByName(new_rows)
    best = contest.groupBy("_key").agg(F.max_by(F.col("row_seq"), _rank_key()).alias("_win"))
    winners = (contest.join(best, "_key").where(F.col("row_seq") == F.col("_win"))
               .dropDuplicates(["_key"]).drop("_win"))
    state = old_rest.unionByName(winners)
    old_seq = old_hit.select("_key", F.col("row_seq").alias("_old_seq"))
    moved = best.join(old_seq, "_key", "left").where(
        F.col("_old_seq").isNull() | (F.col("_old_seq") != F.col("_win")))
    inserted = (new_rows.join(moved.select("_key", F.col("_win").alias("row_seq")), ["_key", "row_seq"])
                .dropDuplicates(["_key"]).withColumn("_sign", F.lit(1)))
    retracted = (old_hit.join(moved.where(F.col("_old_seq").isNotNull())
                              .select("_key", F.col("_old_seq").alias("row_seq")), ["_key", "row_seq"])
                 .withColumn("_sign", F.lit(-1)))
    return state, inserted.unionByName(retracted)


def _signed(col: str) -> Column:
    return F.col(col) * F.col("_sign")


def _apply_months(old: DataFrame | None, changes: DataFrame) -> DataFrame:
    delta = (changes.where(F.col("Booking_Date").isNotNull())
             .groupBy(month_start("Booking_Date").alias("month"))
             .agg(F.sum(F.coalesce(_signed("Deal_Value_USD"), F.lit(0))).alias("revenue"),
                  F.sum(F.when(F.col("Deal_Value_USD").isNotNull(), F.col("_sign")).otherwise(0)).alias("valued"),
                  F.sum("_sign").alias("deals")))
    merged = delta if old is None else old.unionByName(delta)
    return (merged.groupBy("month").agg(F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
                                        F.sum("valued").cast("bigint").alias("valued"),
                                        F.sum("deals").cast("bigint").alias("deals"))
            .where(F.col("deals") != 0))


def _apply_funnel(old: DataFrame | None, changes: DataFrame) -> DataFrame:
    won = F.col("Deal_Status") == "Closed Won"
    delta = changes.agg(*[F.coalesce(F.sum(_signed(c)), F.lit(0)).cast("bigint").alias(c)
                          for c in ("Impressions", "Clicks", "Leads_Generated")],
                        F.coalesce(F.sum(F.when(won, F.col("_sign"))), F.lit(0)).cast("bigint").alias("Conversions"))
    merged = delta if old is None else old.unionByName(delta)
    return merged.agg(*[F.sum(c).cast("bigint").alias(c)
                        for c in ("Impressions", "Clicks", "Leads_Generated", "Conversions")])


def _apply_customers(old: DataFrame | None, changes: DataFrame) -> DataFrame:
    usage = F.col("Usage_Hours_Per_Month")
    delta = (changes.where(F.col("Customer_Name").isNotNull()).groupBy("Customer_Name")
             .agg(F.sum(F.coalesce(_signed("Deal_Value_USD"), F.lit(0))).alias("rev_sum"),
                  F.sum(F.when(F.col("Deal_Value_USD").isNotNull(), F.col("_sign")).otherwise(0)).alias("rev_n"),
                  F.sum(F.when(F.col("Deal_ID").isNotNull(), F.col("_sign")).otherwise(0)).alias("deal_n"),
                  F.sum(F.coalesce(_signed("Seats"), F.lit(0))).alias("seats"),
                  F.sum(F.when(usage.isNotNull(), usage.cast("decimal(38,10)") * F.col("_sign"))
                        .otherwise(F.lit(0).cast("decimal(38,10)"))).alias("usage_sum"),
                  F.sum(F.when(usage.isNotNull(), F.col("_sign")).otherwise(0)).alias("usage_n"),
                  F.sum("_sign").alias("rows")))
    merged = delta if old is None else old.unionByName(delta)
    return (merged.groupBy("Customer_Name")
            .agg(F.sum("rev_sum").cast("decimal(28,2)").alias("rev_sum"), F.sum("rev_n").cast("bigint").alias("rev_n"),
                 F.sum("deal_n").cast("bigint").alias("deal_n"), F.sum("seats").cast("bigint").alias("seats"),
                 F.sum("usage_sum").cast("decimal(38,10)").alias("usage_sum"),
                 F.sum("usage_n").cast("bigint").alias("usage_n"),
                 F.sum("rows").cast("bigint").alias("rows"))
            .where(F.col("rows") != 0))


def unregistered(files: DataFrame, sheets: DataFrame, rows: DataFrame) -> DataFrame:
    """The rows, each once, whose sheet or its file is not in the upload catalog."""
    known = sheets.join(files.select("file_id"), "file_id", "left_semi").select("sheet_id")
    return rows.join(broadcast_if_small(known), "sheet_id", "left_anti").select(*rows.columns).dropDuplicates(["row_seq"])


def _kept(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once and read back."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _upsert_deals(spark: SparkSession, state: StreamState, new_rows: DataFrame, epoch: int) -> DataFrame:
    """Write the deals after ``new_rows``; returns the signed changes, with the columns of the rollups only.

    Everything that is read more than once is read from Parquet, which gives each
    reader just its columns. The first rows of a stream are its deals as they
    are, so they are written a single time.
    """
    old, version = state.latest(spark, "deals", before=epoch), state.version_dir("deals", epoch)
    if old is None:
        new_rows.write.mode("overwrite").parquet(version)
        return spark.read.schema(new_rows.schema).parquet(version).select(*ROLLUP_COLUMNS, F.lit(1).alias("_sign"))
    deals, changes = _deltas(old, _kept(new_rows, "stream-rows"))
    deals.write.mode("overwrite").parquet(version)
    return _kept(changes.select(*ROLLUP_COLUMNS, "_sign"), "stream-changes")


def upsert_batch(spark: SparkSession, state: StreamState, files: DataFrame, sheets: DataFrame,
                 batch: DataFrame, epoch: int) -> None:
    """Apply one micro-batch: upsert deals and apply the signed changes to the rollups."""
    waiting = state.latest(spark, "pending", before=epoch)
    if waiting is not None:
        batch = batch.unionByName(waiting)
    # Written before the upsert reads the catalog: a sheet that is registered in
    # between then has its rows in both places, which changes nothing, not in neither.
    unregistered(files, sheets, batch).write.mode("overwrite").parquet(state.version_dir("pending", epoch))
    changes = _upsert_deals(spark, state, candidates(files, sheets, batch), epoch)
    rollups = {
        "months": _apply_months(state.latest(spark, "months", before=epoch), changes),
        "funnel": _apply_funnel(state.latest(spark, "funnel", before=epoch), changes),
        "customers": _apply_customers(state.latest(spark, "customers", before=epoch), changes),
    }
    for name, df in rollups.items():
        df.write.mode("overwrite").parquet(state.version_dir(name, epoch))


def start_deal_stream(spark: SparkSession, landing_dir: str, state_root: str,
                      max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the ingest stream over ``<landing_dir>/deal_rows`` with state under ``state_root``.

    The upload catalog (files and sheets) is re-read for every batch, so files
    registered after the stream started are picked up.
    """
    tune_for_jobs(spark)
    state = StreamState(state_root)
    rows_path = f"{landing_dir.rstrip('/')}/deal_rows.parquet"
    schema = spark.read.parquet(rows_path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_directory(spark, rows_path):
        stream = reader.parquet(rows_path)
    else:
        # A single landed file: watch its folder for files of that name only.
        folder, name = rows_path.rsplit("/", 1)
        stream = reader.option("pathGlobFilter", name).parquet(folder)

    def each_batch(batch: DataFrame, epoch: int) -> None:
        files = spark.read.parquet(f"{landing_dir.rstrip('/')}/upload_files.parquet")
        sheets = spark.read.parquet(f"{landing_dir.rstrip('/')}/upload_sheets.parquet")
        upsert_batch(spark, state, files, sheets, batch, epoch)

    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", state.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def run_to_end(spark: SparkSession, landing_dir: str, state_root: str | None = None,
               max_files_per_trigger: int | None = None) -> StreamState:
    """Consume everything that has landed, then stop; returns the stream's state."""
    root = state_root or new_run_dir(spark, "deal-stream")
    query = start_deal_stream(spark, landing_dir, root, max_files_per_trigger, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return StreamState(root)


def published(spark: SparkSession, state: StreamState) -> DataFrame:
    """The published deals table of a stream."""
    deals = state.latest(spark, "deals")
    if deals is None:
        fields = ", ".join(["file_id bigint", "row_seq bigint"] + [f"{n} {t}" for n, t in DEAL_COLUMNS])
        return spark.createDataFrame([], fields)
    return deals.select(*DEALS_COLUMNS)


def revenue_by_month(spark: SparkSession, state: StreamState) -> DataFrame:
    """Revenue and deals per booking month, as kept by the stream."""
    months = state.latest(spark, "months")
    if months is None:
        return spark.createDataFrame([], "month date, revenue decimal(28,2), deals bigint")
    return months.select("month", F.when(F.col("valued") > 0, F.col("revenue")).cast("decimal(28,2)").alias("revenue"),
                         "deals")


def funnel(spark: SparkSession, state: StreamState) -> DataFrame:
    """The four funnel stages with percent of impressions, as kept by the stream."""
    totals = state.latest(spark, "funnel")
    if totals is None:
        totals = spark.createDataFrame([(0, 0, 0, 0)], "Impressions bigint, Clicks bigint, "
                                                       "Leads_Generated bigint, Conversions bigint")
    stages = [("Impressions", "Impressions"), ("Clicks", "Clicks"), ("Leads", "Leads_Generated"),
              ("Conversions", "Conversions")]
    rows = totals.select(F.col("Impressions").alias("_first"), F.inline(F.array(*[
        F.struct(F.lit(i + 1).cast("bigint").alias("position"), F.lit(label).alias("Stage"),
                 F.col(col).cast("bigint").alias("Count")) for i, (label, col) in enumerate(stages)])))
    return rows.select("position", "Stage", "Count",
                       F.try_divide(F.col("Count").cast("double") * 100,
                                    F.when(F.col("_first") != 0, F.col("_first").cast("double"))).alias("Pct_Initial"))


def customer_features(spark: SparkSession, state: StreamState) -> DataFrame:
    """Per-customer revenue, deal count, seats and mean usage, as kept by the stream."""
    customers = state.latest(spark, "customers")
    if customers is None:
        return spark.createDataFrame([], "Customer_Name string, Total_Revenue decimal(28,2), Deal_Count bigint, "
                                         "Total_Seats bigint, Avg_Usage_Hours double")
    return customers.select(
        "Customer_Name",
        F.when(F.col("rev_n") > 0, F.col("rev_sum")).cast("decimal(28,2)").alias("Total_Revenue"),
        F.col("deal_n").alias("Deal_Count"), F.col("seats").alias("Total_Seats"),
        F.try_divide(F.col("usage_sum").cast("double"), F.when(F.col("usage_n") > 0, F.col("usage_n").cast("double")))
         .alias("Avg_Usage_Hours"))

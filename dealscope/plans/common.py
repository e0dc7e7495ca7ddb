"""Shared plan steps: from a landing folder to the ingest outputs and the published deals."""

from __future__ import annotations

import threading
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from dealscope.operators import cleaning, publish, uploads
from dealscope.session import list_files, new_run_dir, tune_for_jobs
from dealscope.sources.landing import Landing


@dataclass(frozen=True)
class IngestTables:
    """Folders of one ingest run's written outputs."""

    catalog: str
    report: str
    cleaned: str  # with a mark on the published rows, which are the deals


# Of the tables that an ingest run writes: they are large, and zstd makes them smaller than Spark's default.
COMPRESSION = "zstd"

# Ingest runs of this process: (application, landing folder) ->
# (fingerprint of the landing files, written outputs).
_INGESTS: dict[tuple[str, str], tuple[tuple, IngestTables]] = {}
_LOCK = threading.Lock()


def _fingerprint(spark: SparkSession, landing_dir: str) -> tuple:
    base = landing_dir.rstrip("/")
    return tuple(tuple(list_files(spark, f"{base}/{table}.parquet"))
                 for table in ("upload_files", "upload_sheets", "deal_rows"))


def _run_ingest(spark: SparkSession, landing_dir: str) -> IngestTables:
    """Clean and publish once, writing each stage for the jobs that read it.

    The upload catalog (one row per file) is written first and read back, so
    the many uses below scan a small table instead of re-deriving it. Which
    rows stay and which are published is settled on key columns alone: the
    dedup report holds those of every landed row. Whole rows are then shuffled
    a single time, however many there are, to drop replays and the rows that
    do not stay. The deals are the marked ones of the written cleaned rows and
    are not written again.
    """
    land = Landing.load(spark, landing_dir)
    base = new_run_dir(spark, "ingest")
    tables = IngestTables(f"{base}/catalog", f"{base}/dedup_report", f"{base}/deals")
    uploads.file_catalog(land.files, land.sheets).write.parquet(tables.catalog)
    catalog = spark.read.parquet(tables.catalog)
    landed = cleaning.landed_rows(land.files, land.sheets, cleaning.with_digest(land.rows), catalog)
    # The report reads the keys twice; they are written once, without the other columns.
    keys_dir = f"{base}/landed_keys"
    keys = landed.select("file_id", "row_seq", "uploaded_at", "_colmask", "Deal_ID", "_digest")
    keys.write.parquet(keys_dir, compression=COMPRESSION)
    cleaning.dedup_report(spark.read.parquet(keys_dir)).write.parquet(tables.report, compression=COMPRESSION)
    kept = publish.mark_published(cleaning.kept_keys(spark.read.parquet(tables.report)))
    cleaning.clean_kept(landed, kept).write.parquet(tables.cleaned, compression=COMPRESSION)
    return tables


def ingest_tables(spark: SparkSession, landing_dir: str, refresh: bool = False) -> IngestTables:
    """The ingest outputs of a landing folder, built once per session and landing state.

    The service cleans an upload once and every page reads the result; here
    the outputs are written under the checkpoint folder and rebuilt when any
    landing file changes (path, size or modification time) or on ``refresh``.
    Reading written tables also cuts the cleaning lineage, so later jobs do
    not depend on executors that held its shuffle files.
    """
    tune_for_jobs(spark)
    key = (spark.sparkContext.applicationId, landing_dir.rstrip("/"))
    fingerprint = _fingerprint(spark, landing_dir)
    with _LOCK:
        known = _INGESTS.get(key)
        if known is None or known[0] != fingerprint or refresh:
            known = (fingerprint, _run_ingest(spark, landing_dir))
            _INGESTS[key] = known
    return known[1]


def write_tables(tables: dict[str, DataFrame], output_dir: str) -> dict[str, str]:
    """Write each table as Parquet to a new folder of its name under ``output_dir``; returns the paths.

    A folder that exists already is an error, so no earlier output is lost.
    """
    paths = {name: f"{output_dir.rstrip('/')}/{name}" for name in tables}
    for name, table in tables.items():
        table.write.parquet(paths[name])
    return paths


def published_deals(spark: SparkSession, landing_dir: str, refresh: bool = False) -> DataFrame:
    """The deals every analysis reads: cleaned files merged in upload order."""
    return publish.merge_cleaned(spark.read.parquet(ingest_tables(spark, landing_dir, refresh).cleaned))

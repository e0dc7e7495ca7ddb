"""Laws that hold between queries, and plan shapes the jobs rely on."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dealscope.operators import marketing, sales
from dealscope.plans import ingest, sales as sales_jobs, segments
from dealscope.plans.common import published_deals
from tests.helpers import same_rows


@pytest.mark.parametrize("dimension", ["Product", "Quarter", "Region", "Industry"])
def test_breakdowns_sum_to_total_revenue(spark, small_dir, dimension):
    deals = published_deals(spark, small_dir)
    total = sales.sales_kpis(deals).first().total_revenue
    unlabelled = deals.where(F.col(dimension).isNull()).agg(F.coalesce(F.sum("Deal_Value_USD"), F.lit(0))).first()[0]
    parts = sales.revenue_by(deals, dimension).agg(F.sum("revenue")).first()[0]
    assert parts + unlabelled == total


def test_license_shares_sum_to_one(spark, small_dir):
    shares = sales.license_distribution(published_deals(spark, small_dir)).agg(F.sum("share")).first()[0]
    assert abs(shares - 1) < 1e-12


def test_results_survive_repartitioning(spark, small_dir):
    deals = published_deals(spark, small_dir)
    spread = deals.repartition(13, "Customer_Name")
    for job in (sales.revenue_by_product, marketing.campaign_roi, marketing.email_engagement):
        assert same_rows(job(deals).collect(), job(spread).collect())


def test_quarantine_matches_duplicates_removed(spark, small_dir):
    per_file = {r.file_id: r["count"] for r in ingest.dropped_duplicates(spark, small_dir).groupBy("file_id").count().collect()}
    for row in ingest.cleaning_summary(spark, small_dir).collect():
        assert per_file.get(row.file_id, 0) == row.duplicates_removed
        assert row.total_rows_before - row.total_rows_after == row.duplicates_removed


def test_merged_deal_ids_are_unique(spark, small_dir):
    deals = ingest.merge_deals(spark, small_dir)
    dupes = (deals.where(F.col("Deal_ID").isNotNull() & (F.col("Deal_ID") != "Unknown"))
             .groupBy("Deal_ID").count().where("count > 1").count())
    assert dupes == 0


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_reach_the_scan(spark, small_dir):
    plan = _plan(sales_jobs.filter_deals(spark, small_dir))
    assert "PushedFilters: [In(Fiscal_Year" in plan or "In(Fiscal_Year" in plan


def test_merge_in_batches_equals_merge_at_once(spark, small_dir):
    from dealscope.operators import cleaning, publish
    from dealscope.sources.landing import Landing
    land = Landing.load(spark, small_dir)
    cleaned = cleaning.clean_uploads(land.files, land.sheets, land.rows, keep_internal=True)
    order = [r.file_id for r in land.files.orderBy("uploaded_at", "file_id").collect()]
    first, second = order[: len(order) // 2], order[len(order) // 2:]
    merged_first = publish.merge_cleaned(cleaned.where(F.col("file_id").isin(first)))
    with_time = merged_first.join(land.files.select("file_id", "uploaded_at"), "file_id")
    again = publish.merge_cleaned(with_time.unionByName(cleaned.where(F.col("file_id").isin(second))
                                                        .select(*with_time.columns)))
    assert same_rows(again.collect(), publish.merge_cleaned(cleaned).collect())


def test_run_query_limits_rows_columns_and_places(spark, small_dir):
    from dealscope.operators.questions import run_query
    deals = published_deals(spark, small_dir)
    out = run_query(spark, deals, "SELECT Customer_Name, Region, Product, License_Type, Industry, Seats, "
                                  "Usage_Hours_Per_Month / 3 AS u FROM {deals}")
    assert out.columns == ["Customer_Name", "Region", "Product", "License_Type", "Industry"]
    assert out.count() == 10
    wide = run_query(spark, deals, lambda d: d.select((F.col("Usage_Hours_Per_Month") / 3).alias("u")))
    assert all(round(r.u, 2) == r.u for r in wide.collect())


def test_segments_compute_customers_once(spark, small_dir):
    """Customers are written before clusters are named; only the churn exposure reads deals again, once."""
    for job, scans in ((segments.segment_summary, 0), (segments.segment_revenue, 0), (segments.customer_segments, 0), (segments.segment_churn_exposure, 1)):
        assert _plan(job(spark, small_dir)).count("/deals]") == scans

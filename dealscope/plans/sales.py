"""Sales dashboard jobs over the published deals of a landing folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from dealscope.operators import display, offers, questions, sales
from dealscope.plans.common import published_deals, write_tables

# The dashboard selection used when none is given: fiscal years 2023 and 2024
# in EMEA and APAC, all products and licence types.
EXAMPLE_YEARS = (2023, 2024)
EXAMPLE_REGIONS = ("EMEA", "APAC")


def filter_deals(spark: SparkSession, landing_dir: str, fiscal_years: Sequence[int] | None = EXAMPLE_YEARS,
                 regions: Sequence[str] | None = EXAMPLE_REGIONS, products: Sequence[str] | None = None,
                 license_types: Sequence[str] | None = None) -> DataFrame:
    """Deals matching the dashboard's multi-select filters."""
    return sales.filter_deals(published_deals(spark, landing_dir), fiscal_years, regions, products, license_types)


def sales_dashboard(spark: SparkSession, landing_dir: str, fiscal_years: Sequence[int] | None = EXAMPLE_YEARS,
                    regions: Sequence[str] | None = EXAMPLE_REGIONS, products: Sequence[str] | None = None,
                    license_types: Sequence[str] | None = None) -> DataFrame:
    """The five dashboard breakdowns over the filtered deals (the KPI row: ``sales_dashboard_kpis``)."""
    rows = sales.filter_deals(published_deals(spark, landing_dir), fiscal_years, regions, products, license_types)
    return sales.dashboard_breakdowns(rows)


def sales_dashboard_kpis(spark: SparkSession, landing_dir: str,
                         fiscal_years: Sequence[int] | None = EXAMPLE_YEARS,
                         regions: Sequence[str] | None = EXAMPLE_REGIONS, products: Sequence[str] | None = None,
                         license_types: Sequence[str] | None = None) -> DataFrame:
    """The dashboard's headline KPI row over the filtered deals."""
    rows = sales.filter_deals(published_deals(spark, landing_dir), fiscal_years, regions, products, license_types)
    return sales.sales_kpis(rows)


def run_dashboard(spark: SparkSession, landing_dir: str, output_dir: str,
                  fiscal_years: Sequence[int] | None = None,
                  regions: Sequence[str] | None = None, products: Sequence[str] | None = None,
                  license_types: Sequence[str] | None = None) -> dict[str, str]:
    """Write the dashboard's KPI row and its five breakdown tables for a selection, by default all deals; returns the paths."""
    rows = filter_deals(spark, landing_dir, fiscal_years, regions, products, license_types)
    return write_tables({
        "sales_kpis": sales.sales_kpis(rows),
        "revenue_by_product": sales.revenue_by_product(rows),
        "revenue_by_quarter": sales.revenue_by_quarter(rows),
        "revenue_by_region": sales.revenue_by_region(rows),
        "revenue_by_industry": sales.revenue_by_industry(rows),
        "license_distribution": sales.license_distribution(rows),
    }, output_dir)


def sales_kpis(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Headline sales figures over all deals."""
    return sales.sales_kpis(published_deals(spark, landing_dir))


def revenue_by_product(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Revenue per product."""
    return sales.revenue_by_product(published_deals(spark, landing_dir))


def revenue_by_quarter(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Revenue per quarter label."""
    return sales.revenue_by_quarter(published_deals(spark, landing_dir))


def revenue_by_region(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Revenue per region."""
    return sales.revenue_by_region(published_deals(spark, landing_dir))


def revenue_by_industry(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Revenue per industry."""
    return sales.revenue_by_industry(published_deals(spark, landing_dir))


def license_distribution(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Deals and share per licence type."""
    return sales.license_distribution(published_deals(spark, landing_dir)).select(
        "License_Type", "deals", "share", "position")


def revenue_by_customer_segment(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Revenue per recorded customer segment label."""
    return sales.revenue_by_customer_segment(published_deals(spark, landing_dir))


def filter_options(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Selectable values of every dashboard and marketing filter."""
    return sales.filter_options(published_deals(spark, landing_dir))


def currency_labels(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every deal value as plain, compact and scalar display text."""
    return display.currency_labels(published_deals(spark, landing_dir))


def top_n_by(spark: SparkSession, landing_dir: str, dims: Sequence[str] = ("Region", "Product"),
             measure: str = "Deal_Value_USD", agg: str = "sum", n: int = 10) -> DataFrame:
    """A measure aggregated per business dimensions, top n."""
    return questions.top_n_by(published_deals(spark, landing_dir), dims, measure, agg, n)


def top_customers(spark: SparkSession, landing_dir: str, n: int = 5) -> DataFrame:
    """The top customers by revenue."""
    return questions.top_customers(published_deals(spark, landing_dir), n)


def compare_products(spark: SparkSession, landing_dir: str, a: str = "Forgeline CAD",
                     b: str = "Meshwright Sim") -> DataFrame:
    """Two products' revenue side by side per region."""
    return questions.compare_products(published_deals(spark, landing_dir), a, b)


def license_trend(spark: SparkSession, landing_dir: str,
                  types: Sequence[str] = ("Subscription", "Perpetual")) -> DataFrame:
    """Revenue per fiscal year and quarter for each licence type."""
    return questions.license_trend(published_deals(spark, landing_dir), types)


def underperforming_regions(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Regions below the mean regional revenue."""
    return questions.underperforming_regions(published_deals(spark, landing_dir))


def top_customer_licenses(spark: SparkSession, landing_dir: str, n: int = 10) -> DataFrame:
    """Licence mix of the top customers."""
    return questions.top_customer_licenses(published_deals(spark, landing_dir), n)


def product_churn_customers(spark: SparkSession, landing_dir: str, product: str = "Forgeline CAD") -> DataFrame:
    """Customers of a product with High-risk deals."""
    return questions.product_churn_customers(published_deals(spark, landing_dir), product)


def low_usage_watchlist(spark: SparkSession, landing_dir: str, max_hours: float = 100, n: int = 10) -> DataFrame:
    """Highest-value won deals with low monthly usage."""
    return questions.low_usage_watchlist(published_deals(spark, landing_dir), max_hours, n)


def cross_sell_offers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Products that each customer lacks, likeliest first."""
    return offers.cross_sell_offers(published_deals(spark, landing_dir))


# The question the ask-data page answers when none is given: revenue per product.
EXAMPLE_QUESTION_SQL = ("SELECT Product, SUM(Deal_Value_USD) AS revenue, COUNT(*) AS deals "
                        "FROM {deals} WHERE Product IS NOT NULL GROUP BY Product ORDER BY revenue DESC, Product")


def ask_data_query(spark: SparkSession, landing_dir: str, query: str = EXAMPLE_QUESTION_SQL) -> DataFrame:
    """A caller's query on the deals, capped at ten rows and five columns."""
    return questions.run_query(spark, published_deals(spark, landing_dir), query)


def top_deals_table(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The twenty deals of highest value, ready to put into a report."""
    return display.report_table(published_deals(spark, landing_dir))

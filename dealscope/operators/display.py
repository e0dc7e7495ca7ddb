"""Display text for deal values and result tables, as the pages render them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.functions.formatting import (format_compact_currency, format_compact_table, format_currency,
                                            format_measure, format_scalar, format_table)
from dealscope.operators.sales import REVENUE, select_available

# What a report says about a deal, as far as the table has it.
REPORT_COLUMNS = ("Customer_Name", "Product", "License_Type", "Deal_Stage", "Churn_Risk", REVENUE, "Seats", "Usage_Hours_Per_Month")


def currency_labels(deals: DataFrame) -> DataFrame:
    """Each deal's value as plain currency, compact millions and the scalar answer format."""
    v = F.col("Deal_Value_USD")
    return deals.select("row_seq", "Deal_Value_USD", format_currency(v).alias("plain"),
                        format_compact_currency(v).alias("compact"), format_scalar(v).alias("scalar"))


def display_result(result: DataFrame) -> DataFrame:
    """A result table with every number turned into display text (see ``format_table``)."""
    return format_table(result)


def report_table(deals: DataFrame, rows: int = 20) -> DataFrame:
    """The deals of highest value as a table to put into a report: readable headings, short amounts, usage with its unit.

    Columns that ``deals`` lacks are left out, except for the value, which it must
    have. Deals without a value come last; ties go to the lower row_seq.
    """
    top = deals.orderBy(F.col(REVENUE).desc_nulls_last(), "row_seq").limit(rows)
    shown = select_available(top, REPORT_COLUMNS, required=(REVENUE,))
    if "Usage_Hours_Per_Month" in shown.columns:
        shown = shown.withColumn("Usage_Hours_Per_Month", format_measure("Usage_Hours_Per_Month", 1, " hrs"))
    return format_compact_table(shown, rows)

"""The report table of the highest deals, with worked-out values."""

from __future__ import annotations

from decimal import Decimal

import pytest

from dealscope.operators.display import report_table

DEALS = [(4, "Acme", Decimal("2549999.00"), 1200, 12.25), (2, "Bolt", None, 1, None), (3, "Cord", Decimal("999.50"), 5, 1234.0),
         (1, "Dune", Decimal("999.50"), None, 0.0)]
SCHEMA = "row_seq bigint, Customer_Name string, Deal_Value_USD decimal(18,2), Seats bigint, Usage_Hours_Per_Month double"


def test_highest_deals_first_in_readable_form(spark):
    table = report_table(spark.createDataFrame(DEALS, SCHEMA))
    assert table.columns == ["Customer", "Revenue ($)", "Seats", "Usage (hrs/mo)"]
    assert [tuple(r) for r in table.collect()] == [("Acme", "$2.5M", 1200, "12.2 hrs"), ("Dune", "$1,000", None, "0.0 hrs"),
                                                   ("Cord", "$1,000", 5, "1,234.0 hrs"), ("Bolt", None, 1, None)]
    assert report_table(spark.createDataFrame(DEALS, SCHEMA), 1).count() == 1


def test_missing_columns_and_no_deals(spark):
    deals = spark.createDataFrame(DEALS, SCHEMA)
    assert report_table(deals.drop("Seats", "Usage_Hours_Per_Month").limit(0)).collect() == []
    with pytest.raises(ValueError, match="Deal_Value_USD"):
        report_table(deals.drop("Deal_Value_USD").withColumnRenamed("Seats", "Deal_Value"))

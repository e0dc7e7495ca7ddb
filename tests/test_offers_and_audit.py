"""Cross-sell offers, audited report figures and the renewal forecast on small tables made up for the tests."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dealscope.operators import offers, report_audit
from dealscope.plans import agent

SOLD = "Customer_Name string, Product string, Region string, Churn_Risk string, Deal_Stage string, Deal_Value_USD decimal(18,2), Seats long"


def sold(spark, rows):
    return spark.createDataFrame([(c, p, r, risk, stage, None if v is None else Decimal(v), seats) for c, p, r, risk, stage, v, seats in rows], SOLD)


def test_offers_come_from_owners_of_the_same_products(spark):
    owned = {"a": "XY", "b": "XY", "c": "XZ", "d": "X", "e": "Y", "f": "XYZ", "Unknown": "Z", None: "Z"}
    rows = [(c, p, "EMEA", "Low", "Closed Won", "1", 1) for c, products in owned.items() for p in products]
    deals = sold(spark, rows + rows[:3] + [("g", "X", "EMEA", "Low", "Negotiation", "1", 1), ("a", None, "EMEA", "Low", "Closed Won", "1", 1)])
    found = {(r.Customer_Name, r.Product): (r.position, r.because_of, r.share) for r in offers.cross_sell_offers(deals).collect()}
    # Owners: X 5, Y 4, Z 2. Both X and Y: 3, X and Z: 2, Y and Z: 1.
    assert found == {("a", "Z"): (1, "X", 0.4), ("b", "Z"): (1, "X", 0.4), ("c", "Y"): (1, "X", 0.6), ("d", "Y"): (1, "X", 0.6), ("d", "Z"): (2, "X", 0.4),
                     ("e", "X"): (1, "Y", 0.75), ("e", "Z"): (2, "Y", 0.25)}
    assert offers.cross_sell_offers(deals.limit(0)).count() == 0


@pytest.mark.parametrize("value, computed, claimed, supported", [
    ("$1.2M", "1249999.99", 1.2e6, True), ("$1.2M", "1250000.00", 1.2e6, True), ("1.3m", "1250000.00", 1.3e6, False), ("$1,234", "1234.50", 1234.0, True),
    ("1235", "1234.50", 1235.0, False), ("12.340", "12.34", 12.34, True), ("12.341", "12.34", 12.341, False), ("-5", "-5.49", -5.0, True), ("0", "0.00", 0.0, True),
    ("2B", "2500000000.00", 2e9, True), ("1.000001K", "1000.00", 1000.001, False), ("1.00001K", "1000.01", 1000.01, True), ("7%", "7.00", None, None),
    ("about 7", "7.00", None, None), (None, "7.00", None, None), ("7", None, 7.0, None), ("9" * 45, "7.00", float("9" * 45), False), (".5", "0.50", None, None),
    ("4.35 M", "4350000.00", 4.35e6, True), ("", "0.00", None, None)])
def test_shown_numbers(spark, value, computed, claimed, supported):
    row = spark.createDataFrame([(value, None if computed is None else Decimal(computed))], "v string, c decimal(28,2)") \
        .select(report_audit.claimed_number(F.col("v")), report_audit.shows(F.col("v"), F.col("c"))).first()
    assert tuple(row) == (claimed, supported)


def test_report_figures(spark):
    deals = sold(spark, [("a", "Cad", "EMEA", "High", "Lost", "1000", 5), ("a", "Cad", "APAC", "Low", "Closed Won", "200.5", None), ("b", "Plm", "EMEA", "High", "Lost", None, 7),
                         (None, "Cad", "EMEA", None, "Lost", "30", 1), ("c", None, None, "High", "Lost", "4", 1)])
    labels = ["Total Revenue", "Seats", "Customers", "Accounts at risk", "Deals", "Revenue per deal", "Trend", None]
    runs = spark.createDataFrame([(1, "How is CAD doing?", [(x, "1.2K") for x in labels]), (2, "cad in emea", [("revenue at risk", "1000")]), (3, None, [(x, "3") for x in labels]),
                                  (4, "plm in apac", [("deals", "0")]), (5, "no report", None)], "turn_id long, question string, metrics array<struct<label:string,value:string>>")
    found = {(r.turn_id, r.position): (r.computed if r.computed is None else float(r.computed), r.supported) for r in report_audit.audit_report_metrics(runs, deals).collect()}
    assert [found[1, n + 1] for n in range(8)] == [(1230.5, True), (6, False), (1, False), (1, False), (3, False), (1230.5, True), (None, None), (None, None)]
    assert found[2, 1] == (1000, True) and found[4, 1] == (0, True) and len(found) == 18
    assert [found[3, n + 1] for n in range(5)] == [(1234.5, False), (14, False), (3, True), (3, True), (5, False)]
    assert report_audit.audit_report_metrics(runs, deals.limit(0)).where("computed <> 0").count() == 0


def test_every_stored_metric_is_audited(spark, small_dir):
    assert agent.audit_report_metrics(spark, small_dir).groupBy("turn_id", "position").count().where("count > 1").count() == 0

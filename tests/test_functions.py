"""Column functions: money and date parsing, rounding and display formats."""

from __future__ import annotations

import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from dealscope.functions import numeric, parsing, text


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("x")).first().x


def test_parse_money_forms(spark):
    cases = {" $ 9,000.00 ": Decimal("9000.00"), "-$500.00": Decimal("-500.00"), "12,345": Decimal("12345.00"),
             "4710.4900": Decimal("4710.49"), "1.234,56": Decimal("1.23"), "(1,200.00)": None,
             "USD 1,000.00": None, "€5,000": None, "tbd": None, "n/a": None, "": None, None: None,
             "1.005": Decimal("1.01"), "12345678901234567": None}
    for raw, expected in cases.items():
        assert _one(spark, parsing.parse_money, raw) == expected, raw


def test_parse_booking_date_forms(spark):
    cases = {"2024-03-15": datetime.datetime(2024, 3, 15), "2024-03-15 10:22:00": datetime.datetime(2024, 3, 15, 10, 22),
             "03/15/2024": datetime.datetime(2024, 3, 15), "2024-03-15T00:00:00": datetime.datetime(2024, 3, 15),
             " 2024-03-15 ": datetime.datetime(2024, 3, 15), "15.03.2024": None, "2024-02-30": None,
             "soon": None, "TBD": None, "2024-3-5": None, "NaN": None, None: None}
    for raw, expected in cases.items():
        assert _one(spark, parsing.parse_booking_date, raw) == expected, raw


def test_strip_handles_unicode_space(spark):
    assert _one(spark, text.strip_ws, "　 x  ") == "x"


def test_round_half_even(spark):
    assert _one(spark, lambda c: numeric.round_even(c, 0), 2.5, "double") == 2
    assert _one(spark, lambda c: numeric.round_even(c, 0), 3.5, "double") == 4
    assert _one(spark, lambda c: numeric.round_even(c, 1), Decimal("0.25"), "decimal(18,2)") == Decimal("0.2")


def test_select_available_and_required(spark):
    import pytest
    from dealscope.operators.sales import select_available
    df = spark.createDataFrame([(1, 2)], "a bigint, B bigint")
    assert select_available(df, ["a", "b", "B"]).columns == ["a", "B"]
    with pytest.raises(ValueError, match="Churn_Risk"):
        select_available(df, ["a"], required=["Churn_Risk"])


def test_average_rank_shares_ties(spark):
    from dealscope.operators.segments import average_rank
    df = spark.createDataFrame([(1, 10.0), (2, 20.0), (3, 20.0), (4, 30.0)], "k int, v double")
    ranks = {r.k: r.r for r in df.select("k", average_rank("v").alias("r")).collect()}
    assert ranks == {1: 1.0, 2: 2.5, 3: 2.5, 4: 4.0}


def test_question_with_unnamed_expressions(spark):
    from dealscope.operators.questions import run_query
    deals = spark.createDataFrame([(2, Decimal("1.005")), (3, Decimal("2.345"))], "Seats bigint, v decimal(18,3)")
    out = run_query(spark, deals, "SELECT SUM(Seats)*1.5, SUM(v), SUM(v) FROM {deals}")
    assert tuple(map(float, out.first())) == (7.5, 3.35, 3.35)

"""Money and date parsing agree with a plain statement of the rules on random text."""

from __future__ import annotations

import datetime
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from dealscope.functions import parsing
from dealscope.functions.text import MISSING_TOKENS

MONEY_ALPHABET = "0123456789$,.-+ \t" + "€()USDtb"
DATE_ALPHABET = "0123456789-/: T." + "x"


def money_rule(raw: str | None):
    if raw is None or raw in MISSING_TOKENS:
        return None
    text = raw.replace("$", "").replace(",", "").strip()
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", text):
        return None
    try:
        value = Decimal(text).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return value if abs(value) < Decimal(10) ** 16 else None


def date_rule(raw: str | None):
    if raw is None or raw in MISSING_TOKENS:
        return None
    text = raw.strip()
    forms = [(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d"),
             (r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", "%Y-%m-%d %H:%M:%S"),
             (r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}", "%Y-%m-%dT%H:%M:%S"),
             (r"[0-9]{2}/[0-9]{2}/[0-9]{4}", "%m/%d/%Y")]
    for pattern, fmt in forms:
        if re.fullmatch(pattern, text):
            try:
                return datetime.datetime.strptime(text, fmt)
            except ValueError:
                return None
    return None


def _dates():
    digits = st.text(alphabet="0123456789", min_size=1, max_size=4)
    shaped = st.builds(lambda y, m, d, h, mi, s, sep: f"{y}-{m}-{d}{sep}{h}:{mi}:{s}",
                       digits, digits, digits, digits, digits, digits, st.sampled_from([" ", "T"]))
    us = st.builds(lambda m, d, y: f"{m}/{d}/{y}", digits, digits, digits)
    iso = st.builds(lambda y, m, d: f" {y}-{m}-{d} ", digits, digits, digits)
    return st.one_of(shaped, us, iso, st.text(alphabet=DATE_ALPHABET, max_size=20))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.text(alphabet=MONEY_ALPHABET, max_size=24), st.sampled_from(MISSING_TOKENS)),
                min_size=50, max_size=200))
def test_money_matches_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "raw string")
    got = [r.v for r in df.select(parsing.parse_money("raw").alias("v")).collect()]
    assert got == [money_rule(v) for v in values]


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(_dates(), min_size=50, max_size=200))
def test_dates_match_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "raw string")
    got = [r.v for r in df.select(parsing.parse_booking_date("raw").alias("v")).collect()]
    assert got == [date_rule(v) for v in values]

"""Typed values from the text users type into deal sheets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealscope.functions.text import null_missing_tokens, strip_ws

MONEY_TYPE = "decimal(18,2)"

# After '$' and ',' are deleted and white space stripped: an optional sign, then
# digits with an optional fraction, or a bare fraction.
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def money_text(col: Column | str) -> Column:
    """Money text reduced to its number: missing tokens null, '$' and ',' deleted, stripped."""
    return strip_ws(F.regexp_replace(null_missing_tokens(col), r"[$,]", ""))


def parse_money_text(text: Column) -> Column:
    """decimal(18,2) from text already reduced by :func:`money_text`."""
    return F.when(text.rlike(_NUMBER), text.try_cast(MONEY_TYPE)).cast(MONEY_TYPE)


def parse_money(col: Column | str) -> Column:
    """Money text to decimal(18,2), rounded half up; null when it is not a number.

    Every '$' and ',' is removed and surrounding white space stripped, so
    ``' $ 9,000.00 '`` reads 9000.00 and ``'-$500.00'`` reads -500.00, while
    ``'(1,200.00)'``, ``'USD 1,000.00'``, ``'€5,000'`` and ``'tbd'`` are null. A
    European ``'1.234,56'`` reads 1.23. More than 16 integer digits overflow to null.
    """
    return parse_money_text(money_text(col))


# Accepted booking date forms, tried in order: yyyy-MM-dd, yyyy-MM-dd HH:mm:ss,
# yyyy-MM-ddTHH:mm:ss and MM/dd/yyyy (two-digit month and day).
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_ISO_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-5][0-9]$"
_US_DATE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"


def date_text(col: Column | str) -> Column:
    """Date text with missing tokens null and surrounding white space stripped."""
    return strip_ws(null_missing_tokens(col))


def canonical_date_text(text: Column) -> Column:
    """An accepted date form rewritten as 'yyyy-MM-dd HH:mm:ss'; null for other text."""
    return (F.when(text.rlike(_ISO_DATE), F.concat(text, F.lit(" 00:00:00")))
            .when(text.rlike(_ISO_DATETIME), F.concat(F.substring(text, 1, 10), F.lit(" "),
                                                      F.substring(text, 12, 8)))
            .when(text.rlike(_US_DATE), F.concat(F.substring(text, 7, 4), F.lit("-"),
                                                 F.substring(text, 1, 2), F.lit("-"),
                                                 F.substring(text, 4, 2), F.lit(" 00:00:00"))))


def timestamp_from_canonical(text: Column) -> Column:
    """timestamp_ntz from 'yyyy-MM-dd HH:mm:ss' text; null when the date or time is invalid."""
    def field(pos: int, length: int) -> Column:
        return F.substring(text, pos, length).cast("int")
    # Calendar years start at 1; year 0000 is not a date.
    return F.when(field(1, 4) >= 1, F.try_make_timestamp_ntz(
        field(1, 4), field(6, 2), field(9, 2), field(12, 2), field(15, 2), field(18, 2))).cast("timestamp_ntz")


def parse_booking_date(col: Column | str) -> Column:
    """Date text to timestamp_ntz; null unless a valid date in an accepted form.

    ``'03/15/2024'`` gives 2024-03-15 00:00; ``'15.03.2024'``, ``'2024-02-30'``
    and ``'soon'`` give null.
    """
    return timestamp_from_canonical(canonical_date_text(date_text(col)))


def money_from_double(col: Column | str) -> Column:
    """A float amount to decimal(18,2), rounded half up to cents; NaN is missing."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c.try_cast(MONEY_TYPE)).cast(MONEY_TYPE)
